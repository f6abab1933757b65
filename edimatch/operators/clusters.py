"""Clusters of inbox file names that carry the same invoice.

Two names are linked when rows of both have the same non-empty text (after
removing a byte-order mark, CR and LF) or give the same invoice header (PO,
invoice number, date). Links are never built as pairs: every row yields
link keys (a hash of its text, its header), and each name is linked to the
smallest name of its keys. Clusters are the connected components of these
links, however long the chains of copies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.functions.edi import strip_bom
from edimatch.operators import extract
from edimatch.operators.components import connected_components


def link_keys(rows: DataFrame) -> DataFrame:
    """Distinct ``(filename, key)`` edges of the inbox rows."""
    rows = rows.select("filename", "text")
    normal = F.translate(strip_bom(F.coalesce(F.col("text"), F.lit(""))), "\r\n", "")
    by_text = rows.select("filename", normal.alias("_n")).where(F.col("_n") != "").select(
        "filename", F.concat(F.lit("T:"), F.sha2(F.col("_n"), 256)).alias("key")
    )
    docs = rows.select("filename", strip_bom(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    hdr = extract.headers(docs)
    by_header = hdr.select(
        "filename",
        F.concat(
            F.lit("H:"),
            F.to_json(F.array(F.col("po_number"), F.col("invoice_number"), F.col("date").cast("string"))),
        ).alias("key"),
    )
    return by_text.unionByName(by_header).distinct()


def duplicate_document_clusters(inbox_rows: DataFrame) -> DataFrame:
    """One row per name in a cluster of two or more: ``filename, cluster, names``."""
    keys = link_keys(inbox_rows)
    shared = keys.groupBy("key").agg(F.min("filename").alias("first"), F.max("filename").alias("last"))
    links = keys.join(shared.where("first < last"), "key").select("filename", "first")
    labels = connected_components(links, "filename", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("names"))
    return labels.join(sizes, "component").select(F.col("node").alias("filename"), F.col("component").alias("cluster"), "names")
