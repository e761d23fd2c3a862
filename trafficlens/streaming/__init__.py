"""Structured Streaming jobs: dashboard and hourly refreshes, gap sessions, page ingest."""
