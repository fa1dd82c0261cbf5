"""Structured Streaming jobs and the stateful per-key processors they run."""
