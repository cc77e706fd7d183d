"""Structured Streaming versions of the loads: upserts, de-duplication,
event-time windows and snapshot history fed one load at a time."""
