"""Traffic analytics: event volume, sources and arrival latency."""
