"""Reconciliation rules on hand-made cases, and against a DuckDB statement."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from builders import invoice_rows, receipt_rows
from compare import diff_summary, spark_rows
from pyspark.sql import functions as F

from edimatch import rules as R
from edimatch.operators import findings as FF
from edimatch.operators import ledger
from edimatch.operators.totals import receipt_totals
from edimatch.sources.tables import Tables

AS_OF = dt.date(2020, 2, 2)
JAN31 = dt.date(2020, 1, 31)

# case: (invoice date, [(quantity, price)], [(status, sku, uom, qty, received, remaining, price)])
CASES = {
    "clean": (JAN31, [(10, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "no_receipt": (JAN31, [(10, 5)], []),
    "grace_period": (dt.date(2020, 2, 1), [(10, 5)], []),
    "cancelled": (JAN31, [(10, 5)], [("Cancelled", "A", 1, 10, 0, 0, 5)]),
    "repeated_line": (JAN31, [(10, 5), (10, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "split_lines": (JAN31, [(4, 5), (6, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "short": (JAN31, [(8, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "over": (JAN31, [(12, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "price_at_limit": (JAN31, [(10, 100)], [("Open", "A", 1, 10, 10, 0, 103)]),
    "price_inside": (JAN31, [(10, 100)], [("Open", "A", 1, 10, 10, 0, "102.99")]),
    "negative_rem_single": (JAN31, [(10, 5)], [("Open", "A", 1, 10, 12, -2, 5)]),
    "negative_rem_pack": (JAN31, [(10, 5)], [("Open", "A", 6, 10, 12, -2, 5)]),
    "deleted_sku": (JAN31, [(10, 5)], [("Open", "Deleted", 1, 10, 9, 0, 5)]),
    "case_pack": (JAN31, [(120, 1)], [("Open", "A", 12, 10, 10, 0, 12)]),
    "zero_price": (JAN31, [(10, 0)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "fan_out": (JAN31, [(10, 5)], [("Open", "A", 1, 10, 10, 0, 5), ("Open", "Deleted", 1, 3, 3, 0, 7)]),
    "exact_decimals": (JAN31, [(3, "0.1")], [("Open", "A", 1, 5, 3, 0, "0.1")]),
    "pack_vs_amount": (JAN31, [(120, 1)], [("Open", "A", 12, 10, 10, 0, "12.12")]),
    "cancelled_received": (JAN31, [(10, 5)], [("Cancelled", "A", 1, 10, 10, 0, 5)]),
    "before_period": (dt.date(2019, 12, 31), [(8, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "first_day": (dt.date(2020, 1, 1), [(8, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
    "not_latest_day": (dt.date(2020, 1, 30), [(8, 5)], [("Open", "A", 1, 10, 10, 0, 5)]),
}

MONTH_END_EXPECTED = {
    "no_receipt": R.NOT_FOUND,
    "cancelled": R.CANCELLED_WITH_INVOICE,
    "repeated_line": R.DUPLICATE_PO,
    "short": R.SHORTAGE,
    "over": R.OVERAGE,
    "price_at_limit": R.PRICE_DIFFERENCE,
    "negative_rem_pack": R.NEGATIVE_REMAINING,
    "deleted_sku": R.DELETED_SKU,
    "fan_out": R.OVERAGE,
    "exact_decimals": R.PRICE_DIFFERENCE,
    "cancelled_received": R.CANCELLED_WITH_INVOICE,
    "first_day": R.SHORTAGE,
    "not_latest_day": R.SHORTAGE,
}
DAILY_EXPECTED = {k: v for k, v in MONTH_END_EXPECTED.items() if k not in ("first_day", "not_latest_day")}


@pytest.fixture(scope="module")
def case_tables(spark):
    lines, receipts = [], []
    for po, (date, inv, rec) in CASES.items():
        for q, p in inv:
            lines.append(dict(po_number=po, filename=f"810_{po}.txt", date=date, quantity=q, unit_price=p))
        for status, sku, u, q, got, rem, p in rec:
            receipts.append(
                dict(po_number=po, status=status, sku=sku, uom_quantity=u, quantity=q,
                     received=got, remaining=rem, unit_price=p, date=JAN31)
            )
    return invoice_rows(spark, lines), receipt_rows(spark, receipts)


@pytest.mark.parametrize("mode, expected", [("month_end", MONTH_END_EXPECTED), ("daily", DAILY_EXPECTED)])
def test_case_labels(case_tables, mode, expected):
    lines, receipts = case_tables
    got = FF.findings(lines, receipts, AS_OF, mode).select("po_number", "finding").collect()
    assert sorted((r.po_number, r.finding) for r in got) == sorted(expected.items())


def test_case_variance(case_tables):
    lines, receipts = case_tables
    rows = {r.po_number: r for r in FF.findings(lines, receipts, AS_OF, "month_end").collect()}
    assert str(rows["short"].diff) == "-10.00"
    assert rows["short"].diff_pct == 0.2
    assert rows["cancelled"].diff_pct is None
    assert rows["no_receipt"].status is None and rows["no_receipt"].po_qty is None
    assert rows["no_receipt"].filename == "810_no_receipt.txt"


def test_gate_and_labels_are_never_null(case_tables):
    lines, receipts = case_tables
    gate = FF.discrepancy_gate(lines, receipts, AS_OF).collect()
    assert gate and all(g is not None for r in gate for g in (r.g1, r.g2, r.g3, r.g4, r.g5, r.passes))
    p06 = [r for r in gate if r.po_number == "split_lines"][0]
    assert not p06.passes


def test_wildcard_pairs_each_deleted_group_once(spark):
    # An invoice SKU that is itself 'Deleted' pairs with the deleted group once.
    lines = invoice_rows(spark, [dict(sku="Deleted"), dict(sku="B")])
    receipts = receipt_rows(spark, [dict(sku="Deleted"), dict(sku="B"), dict(sku="C")])
    pairs = FF.invoice_receipt_match(lines, receipts, AS_OF).select("sku", "po_sku").collect()
    assert sorted((r.sku, r.po_sku) for r in pairs) == [("B", "B"), ("B", "Deleted"), ("Deleted", "Deleted")]


def test_report_order_puts_nulls_first(case_tables):
    lines, receipts = case_tables
    rows = FF.report_rows(FF.findings(lines, receipts, AS_OF, "month_end")).collect()
    keys = [(r.edi_date, r.po_number) for r in rows]
    assert keys == sorted(keys)


def _oracle(tables_dir):
    con = duckdb.connect()
    for name in ("invoice_lines", "receipts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def test_history_equals_one_run_per_month(spark, sf001):
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    lines, receipts = t.invoice_lines(), t.receipts()
    months = [dt.date(2026, 10, 1), dt.date(2026, 11, 1), dt.date(2026, 12, 1), dt.date(2027, 1, 1)]
    got = spark_rows(FF.month_end_history(lines, receipts, months[0], months[-1]))
    want = None
    for m in months:
        part = FF.findings(lines, receipts, m, "month_end").select(F.lit(m).alias("run_month"), "*")
        want = part if want is None else want.unionByName(part)
    want_rows = spark_rows(want)
    assert sum(want_rows.values()) > 0
    assert got == want_rows, diff_summary(got, want_rows)


@pytest.mark.parametrize("mode", ["month_end", "daily"])
def test_new_and_resolved_since_previous_run(spark, sf01, mode):
    from collections import Counter

    t = Tables(spark, sf01)
    lines, receipts = t.invoice_lines(), t.receipts()
    as_of, prev = dt.date(2026, 12, 24), dt.date(2026, 11, 24)
    cur_rows = FF.findings(lines, receipts, as_of, mode).collect()
    prev_rows = FF.findings(lines, receipts, prev, mode).collect()

    def ident(r):
        return tuple(r[c] for c in FF.IDENTITY)

    cur_ids, prev_ids = {ident(r) for r in cur_rows}, {ident(r) for r in prev_rows}
    want_new = Counter(tuple(r) for r in cur_rows if ident(r) not in prev_ids)
    want_gone = Counter(tuple(r) for r in prev_rows if ident(r) not in cur_ids)
    got_new = Counter(tuple(r) for r in FF.findings_new_since(lines, receipts, as_of, prev, mode).collect())
    got_gone = Counter(tuple(r) for r in FF.findings_resolved_since(lines, receipts, as_of, prev, mode).collect())
    assert got_new == want_new and got_gone == want_gone
    if mode == "month_end":
        assert sum(want_new.values()) > 0 and sum(want_gone.values()) > 0


def test_findings_by_label_equals_both_modes(spark, sf01):
    from collections import Counter

    t = Tables(spark, sf01)
    lines, receipts = t.invoice_lines(), t.receipts()
    want = Counter()
    for mode in ("daily", "month_end"):
        for r in FF.findings(lines, receipts, "2026-12-24", mode).collect():
            want[(mode, r.finding)] += 1
    got = {(r.mode, r.finding): r.findings for r in FF.findings_by_label(lines, receipts, "2026-12-24").collect()}
    assert got == dict(want)


def _before_exchange(df):
    """The part of the plan whose rows go into its last exchanges."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning", 1)[1]


def test_receipts_are_exchanged_before_they_are_totalled(spark):
    assert "Aggregate" not in _before_exchange(receipt_totals(receipt_rows(spark, [{}])))


def test_ledger_exchanges_lines_before_they_are_totalled(spark):
    lines = invoice_rows(spark, [{}]).withColumn("loaded_on", F.lit(AS_OF).cast("date"))
    assert "Aggregate" not in _before_exchange(ledger._group_versions(lines, dt.date(2020, 1, 1), R.DEFAULT_RULES))


@pytest.fixture()
def order_with_many_files(spark):
    """An order of 12,000 files, made up for the test, whose list is longer than a megabyte, and 40 findings on it."""
    names = F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2((-F.col("id")).cast("string"), 256))
    lines = invoice_rows(spark, [{}]).crossJoin(spark.range(12_000)).withColumn("filename", names)
    return lines.withColumn("sku", F.concat(F.lit("S"), F.col("id") % 40)).drop("id"), receipt_rows(spark, [{"po_number": "other"}])


def test_stored_findings_hold_a_long_file_list_once(spark, order_with_many_files, scratch_dir):
    found = FF.findings(*order_with_many_files, "2020-02-10", "month_end")
    found.coalesce(1).write.parquet(f"{scratch_dir}/found")
    back = spark.read.parquet(f"{scratch_dir}/found")
    size = 12_000 * 130 - 2
    assert back.select(F.length("filename").alias("n")).groupBy("n").count().collect() == [(size, 40)]
    assert sum(p.stat().st_size for p in Path(scratch_dir, "found").glob("*.parquet")) < 3 * size


def test_findings_are_sorted_without_their_file_lists(spark, order_with_many_files):
    rows = FF.findings(*order_with_many_files, "2020-02-10", "month_end", ordered=True)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join") < plan.index("Sort ")
    skus = [r.sku for r in rows.select("sku").collect()]
    assert len(skus) == 40 and skus == sorted(skus)
