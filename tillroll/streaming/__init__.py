"""Structured Streaming jobs: continuous landing ingest and monthly revenue with late rows."""
