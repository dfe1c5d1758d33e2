"""Structured Streaming jobs for model serving and table updates with exactly-once semantics."""
