"""Structured Streaming jobs: the statistics and the ingest run continuously over arriving rows."""
