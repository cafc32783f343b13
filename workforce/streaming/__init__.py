"""Structured Streaming jobs that keep the incremental reports current."""
