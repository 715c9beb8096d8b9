"""Cartwright: Spark jobs for abandoned carts, leaderboards, commissions and org charts."""

__version__ = "0.1.0"
