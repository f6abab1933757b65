"""Queries compared with DuckDB statements of what they compute."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from compare import diff_summary, duckdb_rows, spark_rows

from edimatch.operators import eligibility, order_lines, profiling, totals, validation
from edimatch.sources.tables import Tables

AS_OF = dt.date(2026, 12, 24)


def _con(tables_dir):
    con = duckdb.connect()
    for name in ("invoice_lines", "receipts", "receipt_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


CASES = {
    "eligible_invoice_lines": (lambda t: eligibility.eligible_invoice_lines(t.invoice_lines()), eligibility.ELIGIBLE_INVOICE_LINES_SQL),
    "excluded_invoice_lines": (lambda t: eligibility.excluded_invoice_lines(t.invoice_lines()), eligibility.EXCLUDED_INVOICE_LINES_SQL),
    "eligible_receipts": (lambda t: eligibility.eligible_receipts(t.receipts()), eligibility.ELIGIBLE_RECEIPTS_SQL),
    "invoice_totals_month_end": (
        lambda t: totals.invoice_totals(t.invoice_lines(), AS_OF, "month_end"),
        totals.INVOICE_TOTALS_SQL.format(start="DATE '2026-11-01'"),
    ),
    "invoice_totals_daily": (
        lambda t: totals.invoice_totals(t.invoice_lines(), AS_OF, "daily"),
        totals.INVOICE_TOTALS_SQL.format(start="DATE '2026-12-19'"),
    ),
    "receipt_totals": (lambda t: totals.receipt_totals(t.receipts()), totals.RECEIPT_TOTALS_SQL),
    "latest_receipt_date": (lambda t: totals.latest_receipt_date(t.receipts()), totals.LATEST_RECEIPT_DATE_SQL),
    "files_by_po": (lambda t: totals.files_by_po(t.invoice_lines()), totals.FILES_BY_PO_SQL),
    "daily_invoice_volume": (lambda t: profiling.daily_invoice_volume(t.invoice_lines()), profiling.DAILY_INVOICE_VOLUME_SQL),
    "invoice_document_totals": (lambda t: profiling.invoice_document_totals(t.invoice_lines()), profiling.INVOICE_DOCUMENT_TOTALS_SQL),
    "resent_invoices": (lambda t: profiling.resent_invoices(t.invoice_lines()), profiling.RESENT_INVOICES_SQL),
    "invoices_outside_period": (
        lambda t: profiling.invoices_outside_period(t.invoice_lines(), AS_OF),
        profiling.INVOICES_OUTSIDE_PERIOD_SQL.format(start="DATE '2026-11-01'"),
    ),
    "top_po_by_invoice_lines": (
        lambda t: profiling.top_po_by_invoice_lines(t.invoice_lines(), 20),
        profiling.TOP_PO_BY_INVOICE_LINES_SQL.format(k=20),
    ),
    "receipt_files_per_day": (lambda t: profiling.receipt_files_per_day(t.receipt_files()), profiling.RECEIPT_FILES_PER_DAY_SQL),
    "po_reconciliation_summary": (
        lambda t: profiling.po_reconciliation_summary(t.invoice_lines(), t.receipts()),
        profiling.PO_RECONCILIATION_SUMMARY_SQL,
    ),
    "receipts_without_invoice": (
        lambda t: profiling.receipts_without_invoice(t.invoice_lines(), t.receipts()),
        profiling.RECEIPTS_WITHOUT_INVOICE_SQL,
    ),
    "overbilled_order_lines": (
        lambda t: order_lines.overbilled_order_lines(t.invoice_lines(), t.receipts()),
        order_lines.OVERBILLED_ORDER_LINES_SQL,
    ),
    "invoice_lines_validation": (lambda t: validation.invoice_lines_validation(t.invoice_lines()), validation.INVOICE_LINES_VALIDATION_SQL),
    "receipts_validation": (lambda t: validation.receipts_validation(t.receipts()), validation.RECEIPTS_VALIDATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    build, sql = CASES[name]
    got = build(Tables(spark, tables_dir))
    a = spark_rows(got)
    b = duckdb_rows(_con(tables_dir), sql, got.columns)
    assert a == b, diff_summary(a, b)
