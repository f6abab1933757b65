"""The invoice inbox: a folder of X12 810 files, one document per name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.functions.edi import strip_bom
from edimatch.functions.glob import matches_glob
from edimatch.functions.money import utc_date
from edimatch.rules import DEFAULT_RULES


def file_name() -> Column:
    """Name of the file a row was read from, as the folder shows it."""
    return F.try_url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def read_inbox_folder(spark: SparkSession, path: str, glob: str = DEFAULT_RULES.inbox_glob) -> DataFrame:
    """Read one folder, not recursively, by glob; each file whole.

    Returns ``filename, text, arrived_at`` with the name relative to the
    folder, the text without a leading byte-order mark and the file's
    modification time as its arrival. A zero-byte file gives no row.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .text(path, wholetext=True)
    )
    return raw.select(
        file_name().alias("filename"),
        strip_bom(F.col("value")).alias("text"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def latest_arrivals(inbox: DataFrame, glob: str = DEFAULT_RULES.inbox_glob) -> DataFrame:
    """The folder view of an arrivals table: one row per name matching ``glob``.

    A folder holds one file per name, so the latest arrival wins (ties: the
    greater text by code point). Columns ``filename, text, arrived_at`` with
    the text as it arrived.
    """
    kept = inbox.where(matches_glob(F.col("filename"), glob))
    latest = kept.groupBy("filename").agg(F.max(F.struct("arrived_at", "text")).alias("_m"))
    return latest.select("filename", F.col("_m.text").alias("text"), F.col("_m.arrived_at").alias("arrived_at"))


def daily_documents(inbox: DataFrame, glob: str = DEFAULT_RULES.inbox_glob) -> DataFrame:
    """The latest document of each name and UTC day of arrival: ``filename, text, run_date``."""
    kept = inbox.where(matches_glob(F.col("filename"), glob)).withColumn("run_date", utc_date(F.col("arrived_at")))
    latest = kept.groupBy("filename", "run_date").agg(F.max(F.struct("arrived_at", "text")).alias("_m"))
    return latest.select("filename", strip_bom(F.coalesce("_m.text", F.lit(""))).alias("text"), "run_date")


def documents(inbox: DataFrame, glob: str = DEFAULT_RULES.inbox_glob) -> DataFrame:
    """Documents of the inbox folder: ``filename, text`` with the byte-order mark removed."""
    latest = latest_arrivals(inbox, glob)
    return latest.select("filename", strip_bom(F.coalesce(F.col("text"), F.lit(""))).alias("text"))


def file_count(docs: DataFrame) -> DataFrame:
    """One row: the number of documents found, loaded or not."""
    return docs.agg(F.count(F.lit(1)).alias("files"))
