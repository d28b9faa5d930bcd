"""Streaming jobs that process rows from a landing directory with exactly-once semantics across restarts."""
