"""Streaming and batch sessionization of customer events."""
