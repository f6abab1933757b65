"""Jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

The folder holds ``invoice_lines``, ``receipts``, ``receipt_files`` and
``edi_inbox`` as Parquet. ``edi_inbox`` lists file arrivals of the inbox
folder; the folder itself is its latest arrival per name.

Runs are dated by ``as_of``. When it is not given, a run is dated the day
after the newest receipt date: the nightly run follows the receipts
snapshot it reconciles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.operators import (
    clusters,
    control_totals,
    eligibility,
    extract,
    findings,
    ingest,
    order_lines,
    profiling,
    report,
    settlement,
    sketches,
    totals,
    validation,
)
from edimatch.plans import compaction, runs
from edimatch.rules import DAILY, DEFAULT_RULES, MONTH_END, to_date
from edimatch.session import new_work_dir
from edimatch.sources import inbox
from edimatch.sources.batch_table import BatchTable, VersionedTable
from edimatch.sources.tables import Tables


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """The day after the newest receipt date (today in UTC without receipts)."""
    latest = totals.latest_receipt_date(Tables(spark, tables_dir).receipts()).first()[0]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return latest + dt.timedelta(days=1)


def _as_of(spark: SparkSession, tables_dir: str, as_of) -> dt.date:
    return to_date(as_of) if as_of is not None else default_as_of(spark, tables_dir)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.documents(Tables(spark, tables_dir).edi_inbox(), DEFAULT_RULES.inbox_glob)


# -- extraction -----------------------------------------------------------


def edi_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox folder: one document per ``810_*.txt`` name, latest arrival."""
    return _docs(spark, tables_dir)


def edi_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of invoice files in the inbox, loaded or not."""
    return inbox.file_count(_docs(spark, tables_dir))


def edi_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered segments and elements of every inbox document."""
    return extract.segments(_docs(spark, tables_dir))


def edi_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extraction problem of the inbox documents, with a reason."""
    return extract.rejects(_docs(spark, tables_dir))


def edi_invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice header of each inbox document that gives an invoice."""
    return extract.headers(_docs(spark, tables_dir))


def edi_invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed items of each inbox document that gives an invoice."""
    return extract.items(_docs(spark, tables_dir))


def edi_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox invoices flattened into rows of the invoice table."""
    return extract.invoice_lines(_docs(spark, tables_dir))


def invoices_by_po(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted inbox invoices grouped by PO, loaded ones included."""
    return extract.invoices_by_po(_docs(spark, tables_dir))


def segment_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and files per tag over the inbox."""
    return extract.segment_tag_counts(_docs(spark, tables_dir))


def edi_control_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox invoices against the amount and item count stated in their file."""
    return control_totals.control_totals_check(_docs(spark, tables_dir))


# -- ingestion state ------------------------------------------------------


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names already in the invoice table."""
    return ingest.loaded_files(Tables(spark, tables_dir).invoice_lines())


def loaded_file_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each inbox file's name is already loaded."""
    return ingest.loaded_file_lookup(_docs(spark, tables_dir), Tables(spark, tables_dir).invoice_lines())


def new_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox documents whose names are not loaded yet."""
    return ingest.new_documents(_docs(spark, tables_dir), Tables(spark, tables_dir).invoice_lines())


def processed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a batch ingest does with each inbox file."""
    return ingest.processed_file_manifest(_docs(spark, tables_dir), Tables(spark, tables_dir).invoice_lines())


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of a batch ingest run."""
    return ingest.ingest_run_summary(processed_file_manifest(spark, tables_dir))


def half_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose stored lines are fewer than their items."""
    return ingest.half_loaded_files(_docs(spark, tables_dir), Tables(spark, tables_dir).invoice_lines())


def loaded_name_content_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded names whose inbox content now differs from the stored rows."""
    return ingest.loaded_name_content_changed(_docs(spark, tables_dir), Tables(spark, tables_dir).invoice_lines())


# -- reconciliation ---------------------------------------------------------


def eligible_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines reconciliation considers."""
    return eligibility.eligible_invoice_lines(Tables(spark, tables_dir).invoice_lines())


def excluded_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines reconciliation leaves out, with the reason."""
    return eligibility.excluded_invoice_lines(Tables(spark, tables_dir).invoice_lines())


def eligible_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines reconciliation considers."""
    return eligibility.eligible_receipts(Tables(spark, tables_dir).receipts())


def invoice_totals_month_end(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible invoice lines of the month-end period, totalled per group."""
    t = Tables(spark, tables_dir)
    return totals.invoice_totals(t.invoice_lines(), _as_of(spark, tables_dir, as_of), MONTH_END)


def invoice_totals_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible invoice lines of the last five days, totalled per group."""
    t = Tables(spark, tables_dir)
    return totals.invoice_totals(t.invoice_lines(), _as_of(spark, tables_dir, as_of), DAILY)


def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible receipt lines totalled per group."""
    return totals.receipt_totals(Tables(spark, tables_dir).receipts())


def latest_receipt_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processing date of the daily run."""
    return totals.latest_receipt_date(Tables(spark, tables_dir).receipts())


def files_by_po(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All files ever loaded per PO, as the report lists them."""
    return totals.files_by_po(Tables(spark, tables_dir).invoice_lines())


def invoice_receipt_match(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end invoice groups paired with their receipt groups."""
    t = Tables(spark, tables_dir)
    return findings.invoice_receipt_match(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def discrepancy_gate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gate conditions of each month-end pair."""
    t = Tables(spark, tables_dir)
    return findings.discrepancy_gate(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def finding_labels(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Label of each gated month-end pair."""
    t = Tables(spark, tables_dir)
    return findings.finding_labels(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def variance_measures(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Money difference of each labelled month-end pair."""
    t = Tables(spark, tables_dir)
    return findings.variance_measures(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def findings_month_end(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Invoices since the start of last month that disagree with their POs."""
    t = Tables(spark, tables_dir)
    return findings.findings(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), MONTH_END)


def findings_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Discrepancies of the invoices dated on the newest receipt day."""
    t = Tables(spark, tables_dir)
    return findings.findings(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), DAILY)


def findings_report_rows(spark: SparkSession, tables_dir: str, as_of=None, mode: str = DAILY) -> DataFrame:
    """The findings of a run in report order."""
    t = Tables(spark, tables_dir)
    return findings.findings(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), mode, ordered=True)


def findings_by_label(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Findings of both modes counted and totalled per label."""
    t = Tables(spark, tables_dir)
    return findings.findings_by_label(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def findings_new_since_previous_run(
    spark: SparkSession, tables_dir: str, as_of=None, prev_as_of=None, mode: str = DAILY
) -> DataFrame:
    """Findings a run reports that the run before it did not."""
    t = Tables(spark, tables_dir)
    return findings.findings_new_since(
        t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), prev_as_of, mode
    )


def findings_resolved_since_previous_run(
    spark: SparkSession, tables_dir: str, as_of=None, prev_as_of=None, mode: str = DAILY
) -> DataFrame:
    """Findings of the previous run that the current run no longer reports."""
    t = Tables(spark, tables_dir)
    return findings.findings_resolved_since(
        t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), prev_as_of, mode
    )


def month_end_findings_history(
    spark: SparkSession, tables_dir: str, first_month=None, last_month=None
) -> DataFrame:
    """Month-end findings rerun for every first-of-month in a range.

    Default range: the six months before the month after the run date, and
    that month, so the closes of the last half year are shown.
    """
    t = Tables(spark, tables_dir)
    if last_month is None:
        run = default_as_of(spark, tables_dir)
        last_month = (run.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    last_month = to_date(last_month)
    if first_month is None:
        first_month = _add_months(last_month, -6)
    first_month = to_date(first_month)
    return findings.month_end_history(t.invoice_lines(), t.receipts(), first_month, last_month)


def _add_months(d: dt.date, months: int) -> dt.date:
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)



# -- reports over the stored tables ------------------------------------------


def daily_invoice_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines, files, POs, quantity and amount per invoice date."""
    return profiling.daily_invoice_volume(Tables(spark, tables_dir).invoice_lines())


def invoice_document_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and amounts per loaded file."""
    return profiling.invoice_document_totals(Tables(spark, tables_dir).invoice_lines())


def resent_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices loaded from more than one file."""
    return profiling.resent_invoices(Tables(spark, tables_dir).invoice_lines())


def invoices_outside_period(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible invoices dated before the month-end period."""
    return profiling.invoices_outside_period(
        Tables(spark, tables_dir).invoice_lines(), _as_of(spark, tables_dir, as_of)
    )


def top_po_by_invoice_lines(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The POs with the most invoice lines."""
    return profiling.top_po_by_invoice_lines(Tables(spark, tables_dir).invoice_lines(), k)


def receipt_files_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt files loaded per day."""
    return profiling.receipt_files_per_day(Tables(spark, tables_dir).receipt_files())


def po_reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything invoiced against everything ordered and received, per PO."""
    t = Tables(spark, tables_dir)
    return profiling.po_reconciliation_summary(t.invoice_lines(), t.receipts())


def receipts_without_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt groups no invoice line could ever match."""
    t = Tables(spark, tables_dir)
    return profiling.receipts_without_invoice(t.invoice_lines(), t.receipts())


def price_difference_by_sku(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end price differences per product."""
    t = Tables(spark, tables_dir)
    found = findings.findings_without_files(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), MONTH_END)
    return profiling.price_difference_by_sku(found)


def findings_diff_pct_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Quantiles of the relative differences of month-end findings per label."""
    t = Tables(spark, tables_dir)
    found = findings.findings_without_files(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), MONTH_END)
    return profiling.diff_pct_quantiles(found)


def approx_distinct_files_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct file names arriving per day."""
    return sketches.approx_distinct_files_per_day(Tables(spark, tables_dir).edi_inbox())


def heavy_hitter_po_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POs holding at least one percent of all invoice lines."""
    return sketches.heavy_hitters(Tables(spark, tables_dir).invoice_lines())


def duplicate_document_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox names that carry the same invoice, through any chain of copies."""
    return clusters.duplicate_document_clusters(Tables(spark, tables_dir).edi_inbox())


def _quarantine(spark: SparkSession, bad: DataFrame, name: str) -> DataFrame:
    folder = f"{new_work_dir(spark, 'quarantine')}/{name}"
    bad.write.parquet(folder)
    return spark.read.parquet(folder)


def invoice_lines_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invoice lines whose values cannot be trusted."""
    bad = validation.invoice_lines_validation(Tables(spark, tables_dir).invoice_lines())
    return _quarantine(spark, bad, "invoice_lines")


def receipts_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine receipt lines with missing or impossible values."""
    bad = validation.receipts_validation(Tables(spark, tables_dir).receipts())
    return _quarantine(spark, bad, "receipts")


# -- ingestion jobs ------------------------------------------------------------


def _work_tables(spark: SparkSession, tables_dir: str) -> tuple[BatchTable, BatchTable]:
    """A fresh invoice table over the stored lines, and a fresh rejects table."""
    work = new_work_dir(spark, "ingest")
    t = Tables(spark, tables_dir)
    table = BatchTable(
        spark, f"{work}/invoice_lines", schemas.INVOICE_LINES, base_path=t.path("invoice_lines"), month_of="date"
    )
    rejects = BatchTable(spark, f"{work}/rejects", schemas.REJECTS)
    return table, rejects


def inbox_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one batch ingest of the inbox appends to the invoice table; its counts go to the run log."""
    table, rejects = _work_tables(spark, tables_dir)
    log = BatchTable(spark, f"{new_work_dir(spark, 'ingest-log')}/runs", schemas.INGEST_LOG)
    return runs.batch_ingest(_docs(spark, tables_dir), table, rejects, log=log).appended


def ingest_idempotent(spark: SparkSession, tables_dir: str, repeat: int = 2) -> DataFrame:
    """The invoice table after ``repeat`` batch ingests of the same inbox."""
    table, rejects = _work_tables(spark, tables_dir)
    docs = _docs(spark, tables_dir)
    for _ in range(repeat):
        runs.batch_ingest(docs, table, rejects)
    return table.read()


def rejects_log_upsert(spark: SparkSession, tables_dir: str, repeat: int = 2) -> DataFrame:
    """The stored rejects table after ``repeat`` batch runs over the same inbox."""
    table, rejects = _work_tables(spark, tables_dir)
    docs = _docs(spark, tables_dir)
    for _ in range(repeat):
        runs.batch_ingest(docs, table, rejects)
    return rejects.read()


def ingest_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log of one ingest run per day of arrival."""
    table, _ = _work_tables(spark, tables_dir)
    log = BatchTable(spark, f"{new_work_dir(spark, 'ingest-log')}/runs", schemas.INGEST_LOG)
    return runs.replay_nightly_ingests(Tables(spark, tables_dir).edi_inbox(), table, log)


def findings_ledger_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger of findings after one ingest and reconciliation run per day of arrival."""
    t, work = Tables(spark, tables_dir), new_work_dir(spark, "findings-ledger")
    table, _ = _work_tables(spark, tables_dir)
    log = BatchTable(spark, f"{work}/runs", schemas.INGEST_LOG)
    nights = [r.run_date for r in runs.replay_nightly_ingests(t.edi_inbox(), table, log).collect()]
    ledger = VersionedTable(spark, f"{work}/ledger", schemas.FINDINGS_LEDGER)
    return runs.update_findings_ledger(table, t.receipts(), ledger, nights)


def supplier_dispute_files(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Rows of the reports written to suppliers: month-end findings on their own invoices."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or f"{new_work_dir(spark, 'disputes')}/reports"
    return runs.supplier_reports(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of), out_dir)


def receipt_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the receipt lines, with the time in which it was valid."""
    work = new_work_dir(spark, "receipt-history")
    exports = BatchTable(spark, f"{work}/exports", schemas.EXPORT_LINES)
    rejects = BatchTable(spark, f"{work}/rejects", schemas.RECEIPT_FILE_REJECTS)
    history = VersionedTable(spark, f"{work}/history", schemas.RECEIPT_HISTORY)
    return runs.load_receipt_history(Tables(spark, tables_dir).receipt_inbox(), exports, rejects, history)


def invoice_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice table after replacing files that were half loaded or corrected later."""
    table = BatchTable(spark, f"{new_work_dir(spark, 'repair')}/invoice_lines", schemas.INVOICE_LINES, month_of="date")
    table.append(Tables(spark, tables_dir).invoice_lines(), "stored")
    runs.repair_invoice_table(_docs(spark, tables_dir), table)
    return table.read()


def receipts_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts table built from the warehouses' receipt files."""
    work = new_work_dir(spark, "receipts")
    receipts = VersionedTable(spark, f"{work}/receipts", schemas.RECEIPTS)
    rejects = BatchTable(spark, f"{work}/rejects", schemas.RECEIPT_REJECTS)
    return runs.load_receipt_files(Tables(spark, tables_dir).receipt_inbox(), receipts, rejects)


def inbox_compaction(spark: SparkSession, tables_dir: str, repeat: int = 2) -> DataFrame:
    """The columnar document table after merging all inbox arrivals ``repeat`` times."""
    table = VersionedTable(spark, f"{new_work_dir(spark, 'documents')}/edi_documents", schemas.EDI_INBOX)
    arrivals = Tables(spark, tables_dir).edi_inbox()
    for _ in range(repeat):
        compaction.merge_arrivals(arrivals, table)
    return table.read()


# -- whole runs ----------------------------------------------------------------


def _reconcile(spark: SparkSession, tables_dir: str, as_of, mode: str, out_dir: str | None):
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, f"run-{mode}")
    return runs.reconciliation_run(
        t.invoice_lines(), t.receipts(), _docs(spark, tables_dir), t.receipt_files(),
        _as_of(spark, tables_dir, as_of), mode, out_dir,
    )


def findings_report_export(
    spark: SparkSession, tables_dir: str, as_of=None, mode: str = DAILY, out_dir: str | None = None
) -> DataFrame:
    """Write the run's report file (none without findings) and read it back."""
    run = _reconcile(spark, tables_dir, as_of, mode, out_dir)
    return report.read_report(spark, run.report_path) if run.report_written else run.report


def daily_reconciliation_run(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Daily job: report rows of the latest receipt day, report file and status row."""
    return _reconcile(spark, tables_dir, as_of, DAILY, out_dir).report


def month_end_close_run(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Month-end job: report rows since the start of last month, report file and status row."""
    return _reconcile(spark, tables_dir, as_of, MONTH_END, out_dir).report


def run_status(spark: SparkSession, tables_dir: str, as_of=None, mode: str = DAILY) -> DataFrame:
    """The outcome of a run from its file counts and findings."""
    t = Tables(spark, tables_dir)
    as_of = _as_of(spark, tables_dir, as_of)
    found = findings.findings_without_files(t.invoice_lines(), t.receipts(), as_of, mode)
    return report.run_status(inbox.file_count(_docs(spark, tables_dir)), t.receipt_files(), found, as_of)


def nightly_end_to_end_run(
    spark: SparkSession, tables_dir: str, as_of=None, mode: str = DAILY, out_dir: str | None = None
) -> DataFrame:
    """Ingest the inbox, reconcile the updated table, report and state the outcome."""
    t = Tables(spark, tables_dir)
    as_of = _as_of(spark, tables_dir, as_of)
    table, rejects = _work_tables(spark, tables_dir)
    docs = _docs(spark, tables_dir)
    ingested = runs.batch_ingest(docs, table, rejects)
    appended = ingested.appended.agg(F.count(F.lit(1))).first()[0]
    out_dir = out_dir or new_work_dir(spark, f"nightly-{mode}")
    po_files = BatchTable(spark, f"{out_dir.rstrip('/')}/po_files", schemas.PO_FILES)
    run = runs.reconcile_table(table, po_files, t.receipts(), docs, t.receipt_files(), as_of, mode, out_dir)
    return run.status.withColumn("lines_appended", F.lit(appended).cast("long"))


def po_line_overbilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines invoiced for more units than were ordered, and since when."""
    t = Tables(spark, tables_dir)
    return order_lines.overbilled_order_lines(t.invoice_lines(), t.receipts())


def supplier_findings_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end findings per sender code and label, to rank suppliers."""
    t = Tables(spark, tables_dir)
    as_of = _as_of(spark, tables_dir, as_of)
    found = findings.findings_without_files(t.invoice_lines(), t.receipts(), as_of, MONTH_END)
    return profiling.supplier_findings_summary(found, t.invoice_lines(), as_of, MONTH_END)


def goods_received_not_invoiced(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Value of the goods received but not invoiced at the end of the month before."""
    t = Tables(spark, tables_dir)
    return settlement.goods_received_not_invoiced(t.invoice_lines(), t.receipts(), _as_of(spark, tables_dir, as_of))


def invoice_payment_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which invoice files can be paid, the oldest served first."""
    t = Tables(spark, tables_dir)
    return settlement.invoice_payment_release(t.invoice_lines(), t.receipts())
