"""Accruals and payments against SQL over the given tables, and supplier reports against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
from collections import defaultdict

import duckdb
import pytest
from builders import invoice_rows, receipt_rows
from compare import diff_summary, duckdb_rows, spark_rows

from edimatch.operators import settlement
from edimatch.plans import jobs
from edimatch.schemas import FINDING_COLUMNS, REPORT_HEADERS
from edimatch.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.goods_received_not_invoiced, settlement.GOODS_RECEIVED_NOT_INVOICED_SQL),
        (jobs.invoice_payment_release, settlement.INVOICE_PAYMENT_RELEASE_SQL),
    ],
)
def test_matches_sql(spark, data_root, folder, job, sql):
    con = duckdb.connect()
    for name in ("invoice_lines", "receipts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{folder}/{name}.parquet'")
    dated = "{as_of}" in sql
    got = job(spark, f"{data_root}/{folder}", **({"as_of": "2026-12-24"} if dated else {}))
    a, b = spark_rows(got), duckdb_rows(con, sql.format(as_of="DATE '2026-12-24'"), got.columns)
    assert a == b and a, diff_summary(a, b)


def test_accrual_rounds_half_away_from_zero_once(spark):
    day = dt.date(2026, 11, 30)
    receipts = receipt_rows(spark, [
        dict(sku="A", date=day, received=2, unit_price="0.005"),  # half of 0.01 is 0.005
        dict(sku="B", date=day, received=2, unit_price="-0.005"),
        dict(sku="C", date=day, received=3, unit_price="0.01"),
        dict(sku="D", date=dt.date(2026, 12, 1), received=3),
        dict(sku="Deleted", date=day, received=3),
    ])
    lines = invoice_rows(spark, [dict(sku=s, date=day) for s in "AB"] + [dict(sku="C", date=day, quantity=3)])
    found = settlement.goods_received_not_invoiced(lines, receipts, "2026-12-24").collect()
    assert {r.sku: str(r.accrual) for r in found} == {"A": "0.01", "B": "-0.01"}


def test_oldest_invoices_are_served_first(spark):
    d = [dt.date(2026, 12, n) for n in (1, 2)]
    lines = invoice_rows(spark, [
        dict(filename="b", date=d[0], quantity=4), dict(filename="a", date=d[0], quantity=4), dict(filename="c", date=d[1], quantity=4),
        dict(filename="a", date=d[0], sku="X", quantity=1),
    ])
    receipts = receipt_rows(spark, [dict(received=3, uom_quantity=2), dict(received=None), dict(sku="X", received=1)])
    found = settlement.invoice_payment_release(lines, receipts).collect()
    assert {(r.filename, r.sku): (r.covered_units, r.released) for r in found} == {
        ("a", "A"): (4, True), ("a", "X"): (1, True), ("b", "A"): (2, False), ("c", "A"): (0, False)
    }


def test_each_supplier_gets_its_own_report(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    got = [tuple(r) for r in jobs.supplier_dispute_files(spark, folder, "2026-12-24", f"{scratch_dir}/reports").collect()]
    files = defaultdict(set)
    for r in jobs.eligible_invoice_lines(spark, folder).collect():
        parts = r.filename.split("_")
        files[r.po_number, r.sku, r.date, r.measure_unit, parts[1] if len(parts) > 2 else ""].add(r.filename)
    senders = defaultdict(list)
    for *group, sender in files:
        senders[tuple(group)].append(sender)
    want = []
    for r in jobs.findings_month_end(spark, folder, "2026-12-24").collect():
        group = (r.po_number, r.sku, r.edi_date, r.edi_measure_unit)
        want += [(s, *tuple(r)[:-1], ", ".join(sorted(files[*group, s]))) for s in senders[group]]
    assert sorted(got, key=str) == sorted(want, key=str) and got
    reports = {p.rsplit("sender=", 1)[1] for p in glob.glob(f"{scratch_dir}/reports/sender=*")}
    assert reports == {r[0] for r in want}
    for sender in sorted(reports)[:5]:
        lines = [line for part in sorted(glob.glob(f"{scratch_dir}/reports/sender={sender}/part-*")) for line in open(part, encoding="utf-8")]
        assert lines[0].strip() == ",".join(REPORT_HEADERS) and len(REPORT_HEADERS) == len(FINDING_COLUMNS)
        assert len(lines) == 1 + sum(r[0] == sender for r in want)


def test_no_report_without_findings(spark, data_root, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    from edimatch.plans import runs

    found = runs.supplier_reports(t.invoice_lines().limit(0), t.receipts(), dt.date(2026, 12, 24), f"{scratch_dir}/none")
    assert found.count() == 0 and not glob.glob(f"{scratch_dir}/none*")
