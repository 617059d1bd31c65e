"""Streaming pipeline: ingest each event exactly once and update tables incrementally."""
