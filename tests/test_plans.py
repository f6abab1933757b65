"""Physical plans: built-in expressions only, equi-joins, filters at the scan."""

from __future__ import annotations

import re

import pytest

from edimatch.operators import extract
from edimatch.operators import findings as FF
from edimatch.sources import inbox
from edimatch.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mode", ["month_end", "daily"])
def test_findings_plan(spark, sf001, mode):
    t = Tables(spark, sf001)
    plan = _plan(FF.findings(t.invoice_lines(), t.receipts(), "2026-12-24", mode))
    for node in FORBIDDEN:
        assert node not in plan
    assert re.search(r"date#\d+ >= 2026-1[12]-\d\d", plan)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_extraction_plan_has_no_shuffle_or_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/edi_inbox.parquet").select("filename", "text")
    plan = _plan(extract.invoice_lines(docs))
    for node in FORBIDDEN + ("Exchange",):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(inbox.documents(t.edi_inbox()).select("filename"))
    assert "ReadSchema: struct<filename:string>" in plan
    lines_plan = _plan(t.invoice_lines().select("filename").distinct())
    assert "ReadSchema: struct<filename:string>" in lines_plan
