"""Structured Streaming jobs: continuous maintenance of derived tables as input rows arrive."""
