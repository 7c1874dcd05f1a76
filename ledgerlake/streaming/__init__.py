"""Structured Streaming versions of the loads: replies and report pages as they arrive."""
