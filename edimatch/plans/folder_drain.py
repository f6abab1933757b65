"""Draining the inbox folder: load every invoice file that lies in it, then archive it.

A file stream tells files apart by their path, so it would never read a
corrected file that arrives under an old name. Each file is therefore first
moved out of the inbox into a folder of its own claim, where its path is new,
and the stream reads the claims. A job that stops at any point leaves each
file in the inbox, in a claim or in the archive, and the next one goes on from
there: what the stream has read stands in its checkpoint.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.operators import extract
from edimatch.plans.runs import new_batch_id
from edimatch.rules import DEFAULT_RULES, Rules
from edimatch.sources.batch_table import BatchTable, StoredFile, list_files, move_files
from edimatch.streaming.inbox_stream import ingest_stream, read_inbox_stream

FILES_PER_BATCH = 10_000
#: Tasks that look up the files of a micro-batch; by default each file gets one.
LISTING_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def drain_inbox(
    spark: SparkSession,
    inbox_dir: str,
    done_dir: str,
    work_dir: str,
    table: BatchTable,
    rejects: BatchTable,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> int:
    """Load and archive the files of ``inbox_dir`` until none is left; returns how many were examined.

    The invoice lines of a file are appended to ``table`` unless it has a fatal
    reject or its name is loaded already; problems go to ``rejects``. Every
    examined file then goes to ``done_dir``, in place of an older one of its
    name. Files whose names do not match the inbox pattern stay. ``work_dir``
    keeps claims and checkpoint; runs that share it must follow each other.
    """
    inbox_dir, work_dir = inbox_dir.rstrip("/"), work_dir.rstrip("/")
    examined = 0
    for option, value in LISTING_TASKS.items():
        spark.conf.set(option, value)
    while True:
        arrived = list_files(spark, f"{inbox_dir}/{rules.inbox_glob}")
        if arrived:
            move_files(spark, [f.uri for f in arrived], f"{work_dir}/claimed/{new_batch_id()}")
        claimed = list_files(spark, f"{work_dir}/claimed/*/*")
        if not claimed:
            return examined
        arrivals = read_inbox_stream(spark, f"{work_dir}/claimed/*", rules=rules, max_files_per_trigger=files_per_batch)
        ingest_stream(arrivals, table, rejects, f"{work_dir}/checkpoint").awaitTermination()
        # Claims are archived in their order, so that the latest file of a name stays on top.
        for claim, files in groupby(claimed, lambda f: f.uri.rsplit("/", 2)[1]):
            files = list(files)
            _reject_empty(spark, [f for f in files if not f.bytes], table, rejects, f"empty-{claim}")
            move_files(spark, [f.uri for f in files], done_dir)
        examined += len(claimed)


def _reject_empty(spark: SparkSession, files: list[StoredFile], table: BatchTable, rejects: BatchTable, batch_id: str) -> None:
    """Record the files without any byte, for which a file stream has no row."""
    if files:
        rows = [(f.name, f.changed_at, None, extract.NO_HEADER, None) for f in files]
        found = spark.createDataFrame(rows, "filename string, arrived_at timestamp, pos int, reason string, segment string")
        rejects.append(found.join(table.names(), "filename", "left_anti"), batch_id)


def archived_files(spark: SparkSession, done_dir: str, table: BatchTable) -> DataFrame:
    """``filename, bytes, lines`` of every archived file; ``lines`` are those appended to ``table`` under its name."""
    files = [(f.name, f.bytes) for f in list_files(spark, f"{done_dir.rstrip('/')}/*")]
    lines = table.read_batches().groupBy("filename").agg(F.count(F.lit(1)).alias("lines"))
    listed = spark.createDataFrame(files, "filename string, bytes long")
    return listed.join(lines, "filename", "left").select("filename", "bytes", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
