"""Structured Streaming versions of the intake, upsert, scoring and evaluation jobs."""
