"""Structured Streaming jobs. All retain late data and are exactly-once across restarts."""
