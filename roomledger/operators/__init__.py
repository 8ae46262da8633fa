"""DataFrame -> DataFrame operators of the ingest and reporting pipeline."""
