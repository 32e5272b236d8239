"""Structured Streaming jobs: checkpointed landing, the flagship as a stream, and keyed state."""
