"""Structured Streaming jobs that keep the detail table and daily metrics current."""
