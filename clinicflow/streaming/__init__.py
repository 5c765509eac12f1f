"""Structured Streaming jobs that keep hospital state current."""
