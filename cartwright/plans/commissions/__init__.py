"""Seller ledgers and commission rules.

Sellers are identified only by exact name. Payments with a null seller are grouped as one seller.
"""
