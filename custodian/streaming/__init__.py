"""Structured Streaming jobs over the platform logs."""
