"""Structured Streaming jobs: bronze ingest, trade candles, latest-state upserts, de-duplication."""
