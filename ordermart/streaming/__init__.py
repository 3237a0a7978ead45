"""Structured Streaming jobs that keep the raw log and the warehouse up to date."""
