"""Data sources: archived tables, watched directories and topics."""
