"""Readers and writers: typed table scans, master CSV sheets, snapshots and JSON export."""
