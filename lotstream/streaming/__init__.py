"""Structured Streaming maintainers, idempotent batch tables and the streaming jobs."""
