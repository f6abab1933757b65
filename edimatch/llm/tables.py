"""Work tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edimatch.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the table instead of computing it again, and a lost
    executor costs only its unfinished tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes that Spark hands to a Python worker at once.
ARROW_BATCH_BYTES = 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after setting its session to hand over texts a few megabytes at a time.

    Spark's own limits suit short rows; with long texts, the buffers of a batch
    would take more memory than the work on it.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return docs


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
