"""Supplier invoice reconciliation on Spark.

Extracts invoice lines from X12 810 documents, loads each file once into an
append-only invoice table, matches invoice lines against purchase-order
receipts and reports every discrepancy with one of eight labels.
"""

from edimatch.rules import Rules

__all__ = ["Rules"]
