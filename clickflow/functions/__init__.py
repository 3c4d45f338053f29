"""Column expressions for the shop's data formats: timestamps, JSON, CSV, money and event types."""
