"""Incremental jobs on Structured Streaming: landed files as they arrive."""
