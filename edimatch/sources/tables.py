"""Readers of the stored tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edimatch import schemas


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are selected by name."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class Tables:
    """The tables of one folder: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def invoice_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("invoice_lines"), schemas.INVOICE_LINES)

    def receipts(self) -> DataFrame:
        return read_table(self.spark, self.path("receipts"), schemas.RECEIPTS)

    def receipt_files(self) -> DataFrame:
        return read_table(self.spark, self.path("receipt_files"), schemas.RECEIPT_FILES)

    def edi_inbox(self) -> DataFrame:
        return read_table(self.spark, self.path("edi_inbox"), schemas.EDI_INBOX)

    def receipt_inbox(self) -> DataFrame:
        return read_table(self.spark, self.path("receipt_inbox"))
