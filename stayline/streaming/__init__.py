"""Structured Streaming jobs that apply the batch business rules incrementally as files arrive."""
