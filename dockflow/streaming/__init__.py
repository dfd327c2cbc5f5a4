"""Structured Streaming jobs: document ingest, silver cleaning and hourly availability."""
