"""Structured Streaming jobs: incremental versions of batch jobs with equal final results."""
