"""Structured Streaming jobs: line ingest, streamed market margin, wastage tally, dispatch days."""
