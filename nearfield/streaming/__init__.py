"""Structured Streaming jobs: stream-static distance joins with checkpointed state."""
