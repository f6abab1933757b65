"""Compaction of the inbox's many small files into one document table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edimatch.plans.runs import new_batch_id
from edimatch.rules import DEFAULT_RULES, Rules
from edimatch.sources.batch_table import VersionedTable
from edimatch.sources.inbox import latest_arrivals


def merge_arrivals(arrivals: DataFrame, table: VersionedTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upsert arrivals into the document table by file name.

    A name is inserted, or its row replaced when the arrival is later (ties:
    the greater text). The merged table is written as a new version, so
    readers switch from the old to the new table at once. Texts are kept
    exactly as they arrived. Merging the same arrivals again changes nothing.
    """
    current = table.read().select("filename", "text", "arrived_at")
    merged = latest_arrivals(current.unionByName(arrivals.select("filename", "text", "arrived_at")), rules.inbox_glob)
    table.write_version(merged, new_batch_id())
    return table.read()
