"""Structured Streaming jobs: arrival monitoring, continuous ingest and result loading."""
