"""Order lines compared with everything invoiced for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edimatch.operators.eligibility import eligible_invoice_lines, eligible_receipts
from edimatch.rules import DEFAULT_RULES, Rules

ORDER_LINE = ["po_number", "sku"]


def overbilled_order_lines(lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order lines invoiced for more units than were ordered, and since when.

    Ordered units are quantity times units per ordered unit; receipt rows that
    lack either are left out. ``first_over_date`` is the first invoice date
    up to which more was invoiced than ordered. The running total is taken over
    days, so a hot order line costs one row per invoice date.
    """
    units = F.col("quantity").cast("long") * F.col("uom_quantity")
    ordered = (
        eligible_receipts(receipts, rules)
        .where(units.isNotNull())
        .groupBy(*ORDER_LINE)
        .agg(F.sum(units).alias("ordered_units"))
    )
    per_day = eligible_invoice_lines(lines, rules).groupBy(*ORDER_LINE, "date").agg(F.sum("quantity").alias("units"))
    so_far = F.sum("units").over(Window.partitionBy(*ORDER_LINE).orderBy("date"))
    return (
        per_day.join(ordered, ORDER_LINE)
        .withColumn("so_far", so_far)
        .groupBy(*ORDER_LINE, "ordered_units")
        .agg(
            F.sum("units").alias("invoiced_units"),
            F.min(F.when(F.col("so_far") > F.col("ordered_units"), F.col("date"))).alias("first_over_date"),
        )
        .where(F.col("invoiced_units") > F.col("ordered_units"))
    )


# The same in DuckDB SQL over the tables, for testing.
OVERBILLED_ORDER_LINES_SQL = """
WITH ordered AS (
    SELECT po_number, sku, sum(quantity::BIGINT * uom_quantity) AS ordered_units
    FROM receipts
    WHERE sku <> '0' AND quantity IS NOT NULL AND uom_quantity IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT po_number, sku, date, quantity,
           sum(quantity) OVER (PARTITION BY po_number, sku ORDER BY date) AS so_far
    FROM invoice_lines
    WHERE doc_type = 'DI' AND lower(po_number) <> 'christmas' AND sku <> '0'
)
SELECT po_number, sku, ordered_units, sum(quantity) AS invoiced_units,
       min(date) FILTER (so_far > ordered_units) AS first_over_date
FROM billed JOIN ordered USING (po_number, sku)
GROUP BY ALL
HAVING sum(quantity) > ordered_units
"""
