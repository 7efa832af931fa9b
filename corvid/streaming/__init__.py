"""Structured Streaming versions of the jobs: incremental, checkpointed, restartable."""
