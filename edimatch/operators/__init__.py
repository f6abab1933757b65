"""DataFrame-to-DataFrame operators of extraction, ingestion and reconciliation."""
