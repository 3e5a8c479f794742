"""Long-running Structured Streaming jobs with checkpointed state and idempotent sinks."""
