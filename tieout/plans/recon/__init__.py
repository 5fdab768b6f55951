"""Reconciliation of the legacy extracts (source) against the warehouse (target)."""
