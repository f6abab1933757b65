"""Invoices checked against the amount and item count stated in their own file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.functions import edi
from edimatch.functions.money import WIDE_MONEY, round_cents
from edimatch.operators import extract

AMOUNT_TAG = "TDS"
COUNT_TAG = "CTT"
_CONTROLS = "struct<amount:array<string>,count:array<string>>"


def _controls(text: Column) -> Column:
    """Elements of the first amount and the first count segment after the last header."""
    none = F.struct(F.lit(None).alias("amount"), F.lit(None).alias("count")).cast(_CONTROLS)
    marks = F.filter(
        F.transform(edi.segments_of(text), edi.elements_of),
        lambda el: edi.element(el, 0).isin(edi.HEADER_TAG, AMOUNT_TAG, COUNT_TAG),
    )

    def step(seen: Column, el: Column) -> Column:
        tag = edi.element(el, 0)
        return F.when(tag == edi.HEADER_TAG, none).otherwise(
            F.struct(
                F.coalesce(seen["amount"], F.when(tag == AMOUNT_TAG, el)).alias("amount"),
                F.coalesce(seen["count"], F.when(tag == COUNT_TAG, el)).alias("count"),
            )
        )

    return F.aggregate(marks, none, step)


def control_totals_check(docs: DataFrame) -> DataFrame:
    """Stated against extracted amount and item count of each invoice.

    The stated amount is in cents. A control that is missing or is not a plain
    number is null, and an invoice with such a control does not agree.
    """
    parsed = extract.parse(docs.select("filename", "text", _controls(F.col("text")).alias("controls")))
    cents, count = edi.element(F.col("controls.amount"), 1), edi.element(F.col("controls.count"), 1)
    amount = F.aggregate(
        "items",
        F.lit(0).cast("decimal(38,4)"),
        lambda total, c: (total + edi.parse_int(edi.element(c["el"], 2)) * edi.parse_price(edi.element(c["el"], 4))).cast(
            "decimal(38,4)"
        ),
    )
    row = F.struct(
        F.when(cents.rlike(r"^-?[0-9]{1,18}\z"), (cents.try_cast("decimal(18,0)") * F.lit("0.01").cast("decimal(3,2)")))
        .cast("decimal(18,2)")
        .alias("stated_total"),
        round_cents(amount, WIDE_MONEY).alias("items_total"),
        F.when(count.rlike(r"^[0-9]{1,9}\z"), count.try_cast("int")).alias("stated_items"),
        F.size("items").alias("item_count"),
    )
    checked = parsed.select("filename", F.inline(F.when(~extract.fatal(), F.array(row))))
    agrees = (F.col("stated_total") == F.col("items_total")) & (F.col("stated_items") == F.col("item_count"))
    return checked.withColumn("agrees", F.coalesce(agrees, F.lit(False)))
