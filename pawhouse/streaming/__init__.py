"""Structured Streaming jobs: files of a later batch processed as they arrive."""
