"""Row checks that quarantine stored lines whose values cannot be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.functions.money import line_total

TOTAL_MISMATCH = "TOTAL_MISMATCH"
EMPTY_PO_NUMBER = "EMPTY_PO_NUMBER"
EMPTY_SKU = "EMPTY_SKU"
BAD_UOM = "BAD_UOM"

# Receipt columns that must not be NULL, with the reason each one gives.
RECEIPT_REQUIRED = [
    ("status", "NULL_STATUS"),
    ("measure_unit", "NULL_MEASURE_UNIT"),
    ("uom_quantity", "NULL_UOM_QUANTITY"),
    ("received", "NULL_RECEIVED"),
    ("remaining", "NULL_REMAINING"),
    ("quantity", "NULL_QUANTITY"),
    ("unit_price", "NULL_UNIT_PRICE"),
]


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Sorted array of the reasons whose check holds."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks])
    return F.array_sort(F.filter(flagged, lambda r: r.isNotNull()))


def _blank(c: Column) -> Column:
    return c.rlike(r"\A *\z")


def invoice_lines_validation(lines: DataFrame) -> DataFrame:
    """Invoice lines breaking a rule, with their sorted ``reasons``."""
    expected = line_total(F.col("quantity"), F.col("unit_price"))
    checks = [
        (~F.col("total").eqNullSafe(expected), TOTAL_MISMATCH),
        (_blank(F.col("po_number")), EMPTY_PO_NUMBER),
        (_blank(F.col("sku")), EMPTY_SKU),
    ]
    return lines.withColumn("reasons", _reasons(checks)).where(F.size("reasons") > 0)


def receipts_validation(receipts: DataFrame) -> DataFrame:
    """Receipt lines with missing or impossible values, with sorted ``reasons``."""
    checks = [(F.col(c).isNull(), reason) for c, reason in RECEIPT_REQUIRED]
    checks.append((F.col("uom_quantity") < 1, BAD_UOM))
    return receipts.withColumn("reasons", _reasons(checks)).where(F.size("reasons") > 0)


# The same checks in DuckDB SQL over the tables, for testing.
INVOICE_LINES_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN total IS DISTINCT FROM round_even(quantity * unit_price, 2) THEN 'TOTAL_MISMATCH' END,
      CASE WHEN regexp_full_match(po_number, ' *') THEN 'EMPTY_PO_NUMBER' END,
      CASE WHEN regexp_full_match(sku, ' *') THEN 'EMPTY_SKU' END], lambda x: x IS NOT NULL)) AS reasons
  FROM invoice_lines)
WHERE len(reasons) > 0
"""

RECEIPTS_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN status IS NULL THEN 'NULL_STATUS' END,
      CASE WHEN measure_unit IS NULL THEN 'NULL_MEASURE_UNIT' END,
      CASE WHEN uom_quantity IS NULL THEN 'NULL_UOM_QUANTITY' END,
      CASE WHEN received IS NULL THEN 'NULL_RECEIVED' END,
      CASE WHEN remaining IS NULL THEN 'NULL_REMAINING' END,
      CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
      CASE WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE' END,
      CASE WHEN uom_quantity < 1 THEN 'BAD_UOM' END], lambda x: x IS NOT NULL)) AS reasons
  FROM receipts)
WHERE len(reasons) > 0
"""
