"""Readers and writers for the ledger's tables, exports and snapshots."""
