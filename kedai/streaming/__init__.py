"""Structured Streaming jobs: incremental staging upserts and live daily booking counts."""
