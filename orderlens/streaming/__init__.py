"""Structured Streaming jobs: live boards and the incremental order ingest."""
