"""Structured Streaming jobs: live, restartable versions of the batch jobs."""
