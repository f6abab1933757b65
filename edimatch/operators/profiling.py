"""Reports over the stored tables: volumes, per-file and per-PO summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edimatch import rules as R
from edimatch.functions.money import WIDE_MONEY, line_total, utc_date
from edimatch.operators.eligibility import eligible_invoice_lines, eligible_receipts
from edimatch.operators.totals import period_start, receipt_totals
from edimatch.rules import DEFAULT_RULES, MONTH_END, Rules


def daily_invoice_volume(lines: DataFrame) -> DataFrame:
    """Per invoice date: lines, distinct files and POs, quantity and stored amount."""
    return lines.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("filename").alias("files"),
        F.count_distinct("po_number").alias("pos"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total").cast(WIDE_MONEY).alias("amount"),
    )


def invoice_document_totals(lines: DataFrame) -> DataFrame:
    """Per loaded file: lines, quantity, recomputed and stored amounts."""
    return lines.groupBy("filename").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(line_total(F.col("quantity"), F.col("unit_price"))).cast(WIDE_MONEY).alias("amount"),
        F.sum("total").cast(WIDE_MONEY).alias("stored_amount"),
    )


def resent_invoices(lines: DataFrame) -> DataFrame:
    """Invoices (PO and number) that were loaded from two or more files."""
    per_file = lines.select("po_number", "invoice_number", "filename", "date").distinct()
    grouped = per_file.groupBy("po_number", "invoice_number").agg(
        F.count_distinct("filename").alias("files"),
        F.count_distinct("date").alias("dates"),
        F.array_join(F.array_sort(F.collect_set("filename")), ", ").alias("filenames"),
    )
    return grouped.where(F.col("files") >= 2)


def invoices_outside_period(lines: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible invoices dated before the month-end period, per PO and date."""
    start = period_start(as_of, MONTH_END, rules)
    old = eligible_invoice_lines(lines, rules).where(F.col("date") < F.lit(start))
    return old.groupBy("po_number", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("filename").alias("files"),
        F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).cast(WIDE_MONEY).alias("amount"),
    )


def top_po_by_invoice_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` POs with the most lines (ties by PO), with their share of all lines.

    Counting is a partial aggregation; the top ``k`` is taken per partition
    before one task orders ``k`` rows per partition.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("po_number").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("po_number").asc()).limit(k)
    order = Window.orderBy(F.col("lines").desc(), F.col("po_number").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "po_number",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def receipt_files_per_day(receipt_files: DataFrame) -> DataFrame:
    """Receipt files loaded per UTC day, with their total size."""
    return receipt_files.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
    )


def po_reconciliation_summary(lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One line per invoiced PO comparing invoiced with ordered and received."""
    inv = eligible_invoice_lines(lines, rules).groupBy("po_number").agg(
        F.count(F.lit(1)).alias("invoice_lines"),
        F.count_distinct("filename").alias("files"),
        F.sum("quantity").cast("long").alias("invoiced_quantity"),
        F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).cast(WIDE_MONEY).alias("invoiced_amount"),
    )
    rec = eligible_receipts(receipts, rules).groupBy("po_number").agg(
        F.count(F.lit(1)).alias("receipt_lines"),
        F.sum(F.col("quantity").cast("long") * F.col("uom_quantity")).cast("long").alias("ordered_units"),
        F.round(F.sum((F.col("received").cast("long") + F.col("remaining")) * F.col("unit_price")), 2)
        .cast(WIDE_MONEY)
        .alias("real_amount"),
    )
    joined = inv.join(rec, "po_number", "left")
    return joined.select(
        "po_number",
        "invoice_lines",
        "files",
        "invoiced_quantity",
        "invoiced_amount",
        F.coalesce(F.col("receipt_lines"), F.lit(0)).cast("long").alias("receipt_lines"),
        "ordered_units",
        "real_amount",
    )


def receipts_without_invoice(lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Receipt groups no eligible invoice line of any date could match.

    A SKU group needs an eligible line with the same PO and SKU; a
    ``Deleted`` group any eligible line of its PO. Both are anti joins on
    distinct keys of the invoice side.
    """
    groups = receipt_totals(receipts, rules)
    eligible = eligible_invoice_lines(lines, rules)
    deleted = F.col("sku") == F.lit(rules.deleted_sku)
    by_sku = groups.where(~deleted).join(
        eligible.select("po_number", "sku").distinct(), ["po_number", "sku"], "left_anti"
    )
    by_po = groups.where(deleted).join(eligible.select("po_number").distinct(), "po_number", "left_anti")
    return by_sku.unionByName(by_po).select(
        "po_number", "status", "sku", "date", "measure_unit", "quantity", "received", "real_total"
    )


def price_difference_by_sku(found: DataFrame) -> DataFrame:
    """Price-difference findings per invoice SKU: count, POs and summed difference."""
    return (
        found.where(F.col("finding") == F.lit(R.PRICE_DIFFERENCE))
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("findings"),
            F.count_distinct("po_number").alias("pos"),
            F.sum("diff").cast(WIDE_MONEY).alias("diff"),
        )
    )


def diff_pct_quantiles(found: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ``diff_pct`` per label.

    ``percentile_approx`` keeps a bounded sketch per group, so a label with
    many findings never gathers its values in one place; the rank error is
    at most ``n / accuracy``.
    """
    quantiles = F.percentile_approx("diff_pct", [0.5, 0.9, 0.99], accuracy)
    agg = (
        found.where(F.col("diff_pct").isNotNull())
        .groupBy("finding")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
    )
    return agg.select(
        "finding",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# The same reports in DuckDB SQL over the tables, for testing.
DAILY_INVOICE_VOLUME_SQL = """
SELECT date, count(*) AS lines, count(DISTINCT filename) AS files,
       count(DISTINCT po_number) AS pos, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total) AS DECIMAL(28,2)) AS amount
FROM invoice_lines GROUP BY date
"""

INVOICE_DOCUMENT_TOTALS_SQL = """
SELECT filename, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(round_even(quantity * unit_price, 2)) AS DECIMAL(28,2)) AS amount,
       CAST(sum(total) AS DECIMAL(28,2)) AS stored_amount
FROM invoice_lines GROUP BY filename
"""

RESENT_INVOICES_SQL = """
SELECT po_number, invoice_number, count(DISTINCT filename) AS files,
       count(DISTINCT date) AS dates,
       string_agg(DISTINCT filename, ', ' ORDER BY filename) AS filenames
FROM invoice_lines GROUP BY po_number, invoice_number
HAVING count(DISTINCT filename) >= 2
"""

INVOICES_OUTSIDE_PERIOD_SQL = """
SELECT po_number, date, count(*) AS lines, count(DISTINCT filename) AS files,
       CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(28,2)) AS amount
FROM invoice_lines
WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0' AND date < {start}
GROUP BY po_number, date
"""

TOP_PO_BY_INVOICE_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, po_number) AS INTEGER) AS rank,
       po_number, lines, lines / (SELECT count(*) FROM invoice_lines) AS share
FROM (SELECT po_number, count(*) AS lines FROM invoice_lines GROUP BY po_number)
ORDER BY lines DESC, po_number LIMIT {k}
"""

RECEIPT_FILES_PER_DAY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM receipt_files GROUP BY 1
"""

PO_RECONCILIATION_SUMMARY_SQL = """
WITH inv AS (
  SELECT po_number, count(*) AS invoice_lines, count(DISTINCT filename) AS files,
         CAST(sum(quantity) AS BIGINT) AS invoiced_quantity,
         CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(28,2)) AS invoiced_amount
  FROM invoice_lines
  WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0'
  GROUP BY po_number
), rec AS (
  SELECT po_number, count(*) AS receipt_lines,
         CAST(sum(CAST(quantity AS BIGINT) * uom_quantity) AS BIGINT) AS ordered_units,
         CAST(round(sum((received + remaining) * unit_price), 2) AS DECIMAL(28,2)) AS real_amount
  FROM receipts WHERE sku <> '0' GROUP BY po_number
)
SELECT inv.*, coalesce(rec.receipt_lines, 0) AS receipt_lines, rec.ordered_units, rec.real_amount
FROM inv LEFT JOIN rec USING (po_number)
"""

RECEIPTS_WITHOUT_INVOICE_SQL = """
WITH groups AS (
  SELECT po_number, status, sku, date, measure_unit,
         CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(received) AS BIGINT) AS received,
         CAST(round(sum((received + remaining) * unit_price), 2) AS DECIMAL(18,2)) AS real_total
  FROM receipts WHERE sku <> '0'
  GROUP BY po_number, status, sku, date, measure_unit
), eligible AS (
  SELECT po_number, sku FROM invoice_lines
  WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0'
)
SELECT * FROM groups g
WHERE NOT EXISTS (SELECT 1 FROM eligible e
                  WHERE e.po_number = g.po_number AND (e.sku = g.sku OR g.sku = 'Deleted'))
"""


SENDER_PATTERN = r"^810_([^_]+)_"


def sender_of(filename):
    """The sender code of an inbox file name ``810_<sender>_<n>.txt``, else NULL."""
    code = F.regexp_extract(filename, SENDER_PATTERN, 1)
    return F.when(code != "", code)


def supplier_findings_summary(
    found: DataFrame, lines: DataFrame, as_of: dt.date | str, mode: str = MONTH_END, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Findings per sender and label, to rank suppliers by discrepancies.

    ``found`` are a run's findings. A finding belongs to every sender whose
    files hold eligible lines of its invoice group (PO, SKU, date, unit);
    the group keys are made distinct per sender before the join, so a group
    with many lines adds one row per sender.
    """
    start = period_start(as_of, mode, rules)
    group_senders = (
        eligible_invoice_lines(lines, rules)
        .where(F.col("date") >= F.lit(start))
        .select(
            "po_number",
            "sku",
            F.col("date").alias("edi_date"),
            F.col("measure_unit").alias("edi_measure_unit"),
            sender_of(F.col("filename")).alias("sender"),
        )
        .distinct()
    )
    keys = ["po_number", "sku", "edi_date", "edi_measure_unit"]
    return (
        found.join(group_senders, keys)
        .groupBy("sender", "finding")
        .agg(
            F.count(F.lit(1)).alias("findings"),
            F.count_distinct("po_number").alias("pos"),
            F.sum("edi_total").cast(WIDE_MONEY).alias("edi_total"),
            F.sum("diff").cast(WIDE_MONEY).alias("diff"),
        )
    )
