"""Whole jobs: table folders in, findings, reports and loaded tables out."""
