"""Which stored lines reconciliation considers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.rules import DEFAULT_RULES, Rules

NOT_DI = "NOT_DI"
CHRISTMAS = "CHRISTMAS"
ZERO_SKU = "ZERO_SKU"


def _is_invoice(rules: Rules) -> Column:
    return F.col("doc_type").eqNullSafe(rules.invoice_doc_type)


def _is_holiday_po(rules: Rules) -> Column:
    return F.lower(F.col("po_number")).eqNullSafe(rules.excluded_po_lower)


def _is_excluded_sku(rules: Rules) -> Column:
    return F.col("sku").eqNullSafe(rules.excluded_sku)


def invoice_line_is_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Real invoices (exact doc type), no holiday PO in any case, no freight SKU."""
    return _is_invoice(rules) & ~_is_holiday_po(rules) & ~_is_excluded_sku(rules)


def eligible_invoice_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Invoice lines reconciliation looks at; repeats kept, no date bound."""
    return lines.where(invoice_line_is_eligible(rules))


def excluded_invoice_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The lines left out, each with the first test it fails, for audit."""
    reason = (
        F.when(~_is_invoice(rules), F.lit(NOT_DI))
        .when(_is_holiday_po(rules), F.lit(CHRISTMAS))
        .when(_is_excluded_sku(rules), F.lit(ZERO_SKU))
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def eligible_receipts(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Receipt lines except freight SKU ``0``; nulls, statuses and deleted lines stay."""
    return receipts.where(~F.col("sku").eqNullSafe(rules.excluded_sku))


# The same selections in DuckDB SQL over the tables, for testing.
ELIGIBLE_INVOICE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE doc_type IS NOT DISTINCT FROM 'DI'
  AND lower(po_number) IS DISTINCT FROM 'christmas'
  AND sku IS DISTINCT FROM '0'
"""

EXCLUDED_INVOICE_LINES_SQL = """
SELECT *, CASE WHEN doc_type IS DISTINCT FROM 'DI' THEN 'NOT_DI'
               WHEN lower(po_number) IS NOT DISTINCT FROM 'christmas' THEN 'CHRISTMAS'
               ELSE 'ZERO_SKU' END AS reason
FROM invoice_lines
WHERE doc_type IS DISTINCT FROM 'DI'
   OR lower(po_number) IS NOT DISTINCT FROM 'christmas'
   OR sku IS NOT DISTINCT FROM '0'
"""

ELIGIBLE_RECEIPTS_SQL = """
SELECT * FROM receipts WHERE sku IS DISTINCT FROM '0'
"""
