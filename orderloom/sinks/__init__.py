"""Data sinks: output tables, exports and review queues."""
