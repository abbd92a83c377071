"""Structured Streaming jobs: live ingest, live alerts and live congestion."""
