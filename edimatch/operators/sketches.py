"""Cheap summaries of large tables: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.functions.money import utc_date


def approx_distinct_files_per_day(inbox: DataFrame) -> DataFrame:
    """Distinct file names arriving per UTC day.

    Names are made distinct first and then counted, with both steps combined
    before their shuffle, so one exact method serves quiet and busy days.
    """
    days = inbox.select(utc_date(F.col("arrived_at")).alias("day"), "filename").distinct()
    return days.groupBy("day").agg(F.count("filename").alias("files"))


def heavy_hitters(lines: DataFrame, key: str = "po_number", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    One scan: counts are combined map-side per partition, so a key holding a
    third of the table ships one partial count per partition, and the total
    row count is a one-row scalar subquery.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(share) * total)
