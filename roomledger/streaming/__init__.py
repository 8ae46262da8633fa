"""Structured Streaming versions of the ingest and KPI jobs."""
