"""Checkpointed Structured Streaming jobs."""
