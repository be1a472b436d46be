"""Structured Streaming jobs: loading raw lines as they arrive."""
