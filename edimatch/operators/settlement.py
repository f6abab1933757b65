"""What the books need from invoices and receipts: accruals and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edimatch.functions.money import WIDE_MONEY, integral_divide, round_cents
from edimatch.operators.eligibility import eligible_invoice_lines, eligible_receipts
from edimatch.rules import DEFAULT_RULES, Rules, to_date

ORDER_LINE = ["po_number", "sku"]


def _received_units():
    return F.col("received").cast("long") * F.col("uom_quantity")


def goods_received_not_invoiced(
    lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Value of goods received but not invoiced at the end of the month before ``as_of``.

    Per order line (PO and SKU), the received amount counts for the share of
    units that no invoice bills yet. Receipt rows of removed order lines, or
    without a count, a unit or a price, are left out.
    """
    cut_off = to_date(as_of).replace(day=1) - dt.timedelta(days=1)
    received = (
        eligible_receipts(receipts, rules)
        .where((F.col("date") <= F.lit(cut_off)) & (F.col("sku") != F.lit(rules.deleted_sku)))
        .where(_received_units().isNotNull() & F.col("unit_price").isNotNull())
        .groupBy(*ORDER_LINE)
        .agg(
            F.sum(_received_units()).alias("received_units"),
            F.sum(F.col("received") * F.col("unit_price")).cast("decimal(28,4)").alias("received_amount"),
        )
        .where("received_units > 0")
    )
    invoiced = (
        eligible_invoice_lines(lines, rules)
        .where(F.col("date") <= F.lit(cut_off))
        .groupBy(*ORDER_LINE)
        .agg(F.sum("quantity").cast("long").alias("invoiced_units"))
    )
    open_lines = received.join(invoiced, ORDER_LINE, "left").fillna(0, ["invoiced_units"]).where("received_units > invoiced_units")
    # In ten-thousandths, with whole numbers: one rounding decides the cent.
    amount = (F.abs("received_amount") * 10000).cast("decimal(24,0)")
    units = F.col("received_units").cast("decimal(12,0)")
    missing = (F.col("received_units") - F.col("invoiced_units")).cast("decimal(12,0)")
    cents = integral_divide(amount * missing * 2 + units * 100, units * 200)
    accrual = (F.signum("received_amount").cast("int") * cents.cast("decimal(26,0)") / 100).cast(WIDE_MONEY)
    return open_lines.select(*ORDER_LINE, "received_units", "invoiced_units", "received_amount", accrual.alias("accrual"))


def invoice_payment_release(lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which invoice files can be paid, because everything they bill has been received.

    The received units of an order line cover its invoices from the oldest on:
    by date, then by file name. ``released`` is true on all rows of a file
    whose units are all covered. The running total is taken over days first and
    then within each day, so the window of a hot order line is as long as one of
    its days, not as its history.
    """
    received = (
        eligible_receipts(receipts, rules).where(_received_units().isNotNull())
        .groupBy(*ORDER_LINE).agg(F.sum(_received_units()).alias("received_units"))
    )
    billed = (
        eligible_invoice_lines(lines, rules)
        .groupBy("filename", *ORDER_LINE, "date")
        .agg(
            F.sum("quantity").cast("long").alias("billed_units"),
            round_cents(F.sum(F.col("quantity") * F.col("unit_price")), WIDE_MONEY).alias("amount"),
        )
    )
    days = billed.groupBy(*ORDER_LINE, "date").agg(F.sum("billed_units").alias("day_units"))
    earlier = Window.partitionBy(*ORDER_LINE).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    left = (
        days.join(received, ORDER_LINE, "left")
        .withColumn("left", F.coalesce("received_units", F.lit(0)) - F.coalesce(F.sum("day_units").over(earlier), F.lit(0)))
        .select(*ORDER_LINE, "date", "left")
    )
    before = Window.partitionBy(*ORDER_LINE, "date").orderBy("filename").rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest(F.lit(0), F.col("left") - F.coalesce(F.sum("billed_units").over(before), F.lit(0)))
    covered = billed.join(left, [*ORDER_LINE, "date"]).withColumn("covered_units", F.least("billed_units", free))
    whole = F.min(F.col("covered_units") == F.col("billed_units")).over(Window.partitionBy("filename"))
    return covered.select("filename", *ORDER_LINE, "date", "billed_units", "covered_units", "amount", whole.alias("released"))


# The same in DuckDB SQL over the tables, for testing. {as_of} is a DATE literal.
GOODS_RECEIVED_NOT_INVOICED_SQL = """
WITH cut_off AS (SELECT CAST(date_trunc('month', {as_of}) - INTERVAL 1 DAY AS DATE) AS day),
received AS (
  SELECT po_number, sku, SUM(received * uom_quantity) AS units, SUM(received * unit_price) AS amount
  FROM receipts, cut_off
  WHERE sku NOT IN ('0', 'Deleted') AND date <= day AND received IS NOT NULL AND uom_quantity IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY ALL
), invoiced AS (
  SELECT po_number, sku, SUM(quantity) AS units FROM invoice_lines, cut_off
  WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0' AND date <= day
  GROUP BY ALL
), missing AS (
  SELECT po_number, sku, r.units AS received_units, COALESCE(i.units, 0) AS invoiced_units, r.amount AS received_amount,
         CAST(abs(r.amount) * 10000 AS HUGEINT) AS amount_e4
  FROM received r LEFT JOIN invoiced i USING (po_number, sku)
  WHERE r.units > 0 AND r.units > COALESCE(i.units, 0)
)
SELECT po_number, sku, CAST(received_units AS BIGINT) AS received_units, CAST(invoiced_units AS BIGINT) AS invoiced_units,
       received_amount,
       CAST(sign(received_amount) * ((amount_e4 * (received_units - invoiced_units) * 2 + received_units * 100) // (received_units * 200))
            AS DECIMAL(28, 0)) / 100 AS accrual
FROM missing
"""

INVOICE_PAYMENT_RELEASE_SQL = """
WITH received AS (
  SELECT po_number, sku, SUM(received * uom_quantity) AS units FROM receipts
  WHERE sku <> '0' AND received IS NOT NULL AND uom_quantity IS NOT NULL GROUP BY ALL
), billed AS (
  SELECT filename, po_number, sku, date, SUM(quantity) AS billed_units, ROUND(SUM(quantity * unit_price), 2) AS amount
  FROM invoice_lines WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0'
  GROUP BY ALL
), covered AS (
  SELECT b.*, LEAST(billed_units, GREATEST(0, COALESCE(r.units, 0) - COALESCE(SUM(billed_units) OVER (
           PARTITION BY po_number, sku ORDER BY date, filename ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS covered_units
  FROM billed b LEFT JOIN received r USING (po_number, sku)
)
SELECT filename, po_number, sku, date, CAST(billed_units AS BIGINT) AS billed_units, CAST(covered_units AS BIGINT) AS covered_units,
       amount, bool_and(covered_units = billed_units) OVER (PARTITION BY filename) AS released
FROM covered
"""
