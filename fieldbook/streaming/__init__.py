"""Structured Streaming jobs: continuous ingest and incrementally maintained results."""
