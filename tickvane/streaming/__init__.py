"""Structured Streaming jobs: bars, trade ingest and dedup, forecasts, stores, snapshots and news scoring."""
