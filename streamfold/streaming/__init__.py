"""Structured Streaming forms of the jobs: restartable, checkpointed queries."""
