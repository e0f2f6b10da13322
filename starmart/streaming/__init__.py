"""Structured Streaming versions of the staging jobs, with an idempotent upsert sink."""
