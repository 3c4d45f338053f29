"""Streaming execution: locations, triggers, exactly-once output tables and replays."""
