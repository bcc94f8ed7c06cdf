"""Reconciliation of the legacy and migrated terminal tables, and repair of the migrated data."""
