"""Pairing of invoice groups with receipt groups.

An invoice group pairs with every receipt group of the same PO whose SKU is
equal, and with every ``Deleted`` receipt group of the PO. The wildcard is a
theta condition on the PO alone, which would put a whole blanket PO into one
join task. Instead each ``Deleted`` group is first copied to the distinct
invoice SKUs of its PO (a join on already-aggregated keys whose size is
bounded by the result), so the final match is one equi-join on (PO, SKU) that
spreads a hot PO over all of its SKUs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.rules import DEFAULT_RULES, Rules

MATCH_SKU = "_match_sku"


def _prefixed(receipt_groups: DataFrame) -> DataFrame:
    return receipt_groups.select([F.col(c).alias(f"po_{c}") for c in receipt_groups.columns])


def match(invoice_groups: DataFrame, receipt_groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left join of invoice groups to receipt groups with the SKU wildcard.

    Receipt columns come back prefixed ``po_``; an invoice group without any
    partner gives one row whose receipt columns are NULL.
    """
    rec = _prefixed(receipt_groups)
    deleted = F.col("po_sku") == F.lit(rules.deleted_sku)
    exact = rec.where(~deleted).withColumn(MATCH_SKU, F.col("po_sku"))
    invoice_skus = invoice_groups.select(
        F.col("po_number").alias("_inv_po"), F.col("sku").alias(MATCH_SKU)
    ).distinct()
    wildcard = (
        rec.where(deleted)
        .join(invoice_skus, F.col("po_po_number") == F.col("_inv_po"))
        .drop("_inv_po")
    )
    partners = exact.unionByName(wildcard)
    cond = (F.col("po_number") == F.col("po_po_number")) & (F.col("sku") == F.col(MATCH_SKU))
    return invoice_groups.join(partners, cond, "left").drop("po_po_number", MATCH_SKU)


MATCH_COLUMNS = [
    "po_number",
    "sku",
    "date",
    "measure_unit",
    "quantity",
    "unit_price",
    "total",
    "line_count",
    "po_status",
    "po_sku",
    "po_date",
    "po_measure_unit",
    "po_uom_quantity",
    "po_received",
    "po_remaining",
    "po_rev_quantity",
    "po_quantity",
    "po_unit_price",
    "po_real_total",
]
