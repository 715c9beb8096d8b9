"""Org hierarchy analytics: direct and indirect managers, spans of control and integrity checks.

The hierarchy may have multiple roots, unknown managers and cycles. Upward traversal stops at a
root, an unknown manager or an already visited employee. No employee counts as their own manager.
"""
