"""Structured Streaming versions of the intensity, profile, forecast and ingest jobs."""
