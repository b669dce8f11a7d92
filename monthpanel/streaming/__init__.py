"""Structured Streaming jobs: files and lines read as they arrive."""
