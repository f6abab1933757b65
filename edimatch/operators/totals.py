"""Group totals of both sides of the match, and the per-PO helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.functions.money import mean, round_cents
from edimatch.operators.eligibility import eligible_invoice_lines, eligible_receipts
from edimatch.rules import DAILY, DEFAULT_RULES, MONTH_END, Rules, to_date
from edimatch.schemas import INVOICE_GROUP_KEYS, RECEIPT_GROUP_KEYS

# Hidden columns that carry exact price sums, so that tests on mean prices
# can be cross-multiplied instead of dividing.
PRICE_SUM = "_price_sum"
PRICE_N = "_price_n"


def period_start(as_of: dt.date | str, mode: str, rules: Rules = DEFAULT_RULES) -> dt.date:
    """First invoice date a run looks at; there is no upper bound.

    Daily: ``as_of`` minus the look-back days. Month-end: the first day of
    the month before ``as_of``.
    """
    as_of = to_date(as_of)
    if mode == DAILY:
        return as_of - dt.timedelta(days=rules.daily_lookback_days)
    if mode == MONTH_END:
        first = as_of.replace(day=1)
        return (first - dt.timedelta(days=1)).replace(day=1)
    raise ValueError(f"unknown mode {mode!r}")


def invoice_groups(
    lines: DataFrame,
    as_of: dt.date | str,
    mode: str = MONTH_END,
    rules: Rules = DEFAULT_RULES,
    keep_exact: bool = False,
) -> DataFrame:
    """Eligible invoice lines of the period, totalled per PO, SKU, date and unit.

    ``unit_price`` is the plain mean over lines, ``total`` the rounded sum of
    quantity times price (the stored ``total`` column is not used) and
    ``line_count`` counts repeated lines each time. With ``keep_exact`` the
    price sum and count travel along for exact comparisons.
    """
    start = period_start(as_of, mode, rules)
    eligible = eligible_invoice_lines(lines, rules).where(F.col("date") >= F.lit(start))
    aggs = [
        F.sum("quantity").cast("long").alias("quantity"),
        mean("unit_price").alias("unit_price"),
        round_cents(F.sum(F.col("quantity") * F.col("unit_price"))).alias("total"),
        F.count(F.lit(1)).alias("line_count"),
    ]
    if keep_exact:
        aggs += [F.sum("unit_price").alias(PRICE_SUM), F.count("unit_price").alias(PRICE_N)]
    return eligible.groupBy(*INVOICE_GROUP_KEYS).agg(*aggs)


def invoice_totals(
    lines: DataFrame, as_of: dt.date | str, mode: str = MONTH_END, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Public form of :func:`invoice_groups` with the eight report columns."""
    return invoice_groups(lines, as_of, mode, rules)


def receipt_totals(receipts: DataFrame, rules: Rules = DEFAULT_RULES, keep_exact: bool = False) -> DataFrame:
    """Eligible receipt lines per PO, status, SKU, date and unit.

    NULL keys form their own groups; a NULL term adds nothing to its
    aggregate, and an aggregate without any non-NULL term is NULL.
    """
    rev = F.col("received").cast("long") + F.col("remaining")
    aggs = [
        F.max("uom_quantity").alias("uom_quantity"),
        F.sum("received").cast("long").alias("received"),
        F.sum("remaining").cast("long").alias("remaining"),
        F.sum(rev).cast("long").alias("rev_quantity"),
        F.sum("quantity").cast("long").alias("quantity"),
        mean("unit_price").alias("unit_price"),
        round_cents(F.sum(F.col("quantity") * F.col("unit_price"))).alias("total"),
        round_cents(F.sum(rev * F.col("unit_price"))).alias("real_total"),
    ]
    if keep_exact:
        aggs += [F.sum("unit_price").alias(PRICE_SUM), F.count("unit_price").alias(PRICE_N)]
    # Most groups have one line, so totals made before the exchange would fill the memory of a task and save nothing.
    return eligible_receipts(receipts, rules).repartition(*RECEIPT_GROUP_KEYS).groupBy(*RECEIPT_GROUP_KEYS).agg(*aggs)


def latest_receipt_date(receipts: DataFrame) -> DataFrame:
    """One row: the newest receipt date over all receipts (NULL when empty)."""
    return receipts.agg(F.max("date").alias("latest_date"))


def files_by_po(lines: DataFrame) -> DataFrame:
    """Every file ever loaded for a PO, sorted by code point and joined by ', '.

    Names are made distinct per PO first, so a PO with many repeated lines
    ships each name once; the list of one PO is the report's own field.
    """
    names = lines.select("po_number", "filename").distinct()
    return names.groupBy("po_number").agg(
        F.array_join(F.array_sort(F.collect_list("filename")), ", ").alias("filenames")
    )


# The same totals in DuckDB SQL over the tables, for testing. {start} is the
# first date of the period as a DATE literal.
INVOICE_TOTALS_SQL = """
SELECT po_number, sku, date, measure_unit,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(avg(unit_price) AS DOUBLE) AS unit_price,
       CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(18,2)) AS total,
       count(*) AS line_count
FROM invoice_lines
WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0' AND date >= {start}
GROUP BY po_number, sku, date, measure_unit
"""

RECEIPT_TOTALS_SQL = """
SELECT po_number, status, sku, date, measure_unit,
       max(uom_quantity) AS uom_quantity,
       CAST(sum(received) AS BIGINT) AS received,
       CAST(sum(remaining) AS BIGINT) AS remaining,
       CAST(sum(received + remaining) AS BIGINT) AS rev_quantity,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(avg(unit_price) AS DOUBLE) AS unit_price,
       CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(18,2)) AS total,
       CAST(round(sum((received + remaining) * unit_price), 2) AS DECIMAL(18,2)) AS real_total
FROM receipts
WHERE sku <> '0'
GROUP BY po_number, status, sku, date, measure_unit
"""

LATEST_RECEIPT_DATE_SQL = """
SELECT max(date) AS latest_date FROM receipts
"""

FILES_BY_PO_SQL = """
SELECT po_number, string_agg(filename, ', ' ORDER BY filename) AS filenames
FROM (SELECT DISTINCT po_number, filename FROM invoice_lines)
GROUP BY po_number
"""
