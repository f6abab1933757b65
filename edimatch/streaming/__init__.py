"""Streaming ingestion of the invoice inbox."""
