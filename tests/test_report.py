"""Report file and run outcome."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from builders import invoice_rows, receipt_rows
from compare import spark_rows
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.operators import findings as FF
from edimatch.operators.findings import REPORT_ORDER, lists_are_small
from edimatch.plans import jobs, runs
from edimatch.schemas import FINDING_COLUMNS, REPORT_HEADERS
from edimatch.sources.tables import Tables

AS_OF = dt.date(2020, 2, 2)


def _receipt_files(spark, days):
    rows = [(i, f"received_po_wh01_{i}.csv", dt.datetime.combine(d, dt.time(6)), 10) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, schemas.RECEIPT_FILES)


def _docs(spark, n):
    return spark.createDataFrame([(f"810_{i}.txt", "") for i in range(n)], "filename string, text string")


def test_report_written_only_with_findings(spark, scratch_dir):
    lines = invoice_rows(spark, [dict(quantity=8, unit_price=5, description="Cap, 'red'")])
    receipts = receipt_rows(spark, [dict(quantity=10, received=10, unit_price=5)])
    docs = spark.createDataFrame([("810_T_1.txt", "")], "filename string, text string")
    files = _receipt_files(spark, [AS_OF])
    run = runs.reconciliation_run(lines, receipts, docs, files, AS_OF, "month_end", os.path.join(scratch_dir, "a"))
    assert run.report_written
    assert spark_rows(run.report) == spark_rows(FF.findings(lines, receipts, AS_OF, "month_end"))
    assert run.status.first().status == "FINDINGS"
    csv = [f for f in os.listdir(run.report_path) if f.endswith(".csv")]
    with open(os.path.join(run.report_path, csv[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.split(",") == schemas.REPORT_HEADERS

    clean = receipt_rows(spark, [dict(quantity=8, received=8, unit_price=5)])
    run = runs.reconciliation_run(lines, clean, docs, files, AS_OF, "month_end", os.path.join(scratch_dir, "b"))
    assert not run.report_written
    assert not os.path.exists(run.report_path)
    assert run.report.count() == 0
    assert run.status.first().status == "CLEAN"


def test_nightly_run_counts_what_it_loads(spark, sf001):
    row = jobs.nightly_end_to_end_run(spark, sf001, mode="month_end").first()
    table, _ = jobs._work_tables(spark, sf001)
    loaded = runs.batch_ingest(jobs._docs(spark, sf001), table).appended.count()
    found = FF.findings(table.read(), Tables(spark, sf001).receipts(), jobs._as_of(spark, sf001, None), "month_end")
    assert loaded and (row.lines_appended, row.findings) == (loaded, found.count())


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_parts_follow_the_report_order(spark, sf001, scratch_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runs, "REPORT_PART_BYTES", 20_000)
    monkeypatch.setattr(runs, "lists_are_small", lambda lists: lists_are_small(lists, broadcast_bytes))
    returned = [tuple(r) for r in jobs.month_end_close_run(spark, sf001, "2026-12-24", scratch_dir).collect()]
    parts = sorted(glob.glob(f"{scratch_dir}/report/part-*"))
    csv.field_size_limit(1 << 30)
    written = [row for part in parts for row in csv.reader(open(part, encoding="utf-8", newline=""))]
    assert written[0] == REPORT_HEADERS and (len(parts) > 1 or not broadcast_bytes)
    key = [FINDING_COLUMNS.index(c) for c in REPORT_ORDER]
    assert [[r[k] for k in key] for r in written[1:]] == [["" if r[k] is None else str(r[k]) for k in key] for r in returned]
    want = [tuple(r) for r in jobs.findings_month_end(spark, sf001, "2026-12-24").collect()]
    assert sorted(returned, key=str) == sorted(want, key=str) and want
    assert sorted(r[-1] for r in written[1:]) == sorted(r[-1] for r in want)


def test_returned_rows_are_in_as_many_parts_as_the_report(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(runs, "REPORT_PART_BYTES", 20_000)
    returned = jobs.month_end_close_run(spark, sf001, "2026-12-24", scratch_dir)
    parts = glob.glob(f"{scratch_dir}/report/part-*")
    assert returned.select(F.spark_partition_id()).distinct().count() == len(parts) > 1
