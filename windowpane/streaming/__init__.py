"""The review statistics job as checkpointed Structured Streaming queries."""
