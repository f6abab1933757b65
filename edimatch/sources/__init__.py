"""Readers of the stored tables and of the invoice inbox."""
