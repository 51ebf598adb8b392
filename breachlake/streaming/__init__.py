"""Structured Streaming jobs: Bronze ingest of CSV drops, Silver incidents and rule counts."""
