"""Whole jobs: batch ingest of the inbox, reconciliation runs, the nightly run.

Every job reads its inputs as DataFrames and writes through Spark's file
writers into folders given by the caller.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.functions import edi
from edimatch.operators import disputes, extract, ingest, ledger, receipt_files, receipt_history
from edimatch.operators.findings import attach_lists, findings_without_files, lists_are_small, report_order, report_rows
from edimatch.operators.report import run_status, write_report
from edimatch.operators.totals import files_by_po, period_start
from edimatch.rules import DEFAULT_RULES, MONTH_END, Rules
from edimatch.sources import inbox
from edimatch.sources.batch_table import BATCH_COLUMN, BatchTable, VersionedTable, move_files

#: Bytes of file lists in a part of the report, about.
REPORT_PART_BYTES = 128 << 20
REJECT_KEY = ["filename", "reason", "pos"]
#: Id under which the pairs of an invoice table's read-only base are kept.
BASE_BATCH = "base"


@dataclass
class IngestRun:
    batch_id: str
    appended: DataFrame
    rejects: DataFrame
    summary: DataFrame


def new_batch_id() -> str:
    """Batch ids sort by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def upsert_rejects(rejects: DataFrame, store: BatchTable, batch_id: str) -> DataFrame:
    """Merge rejects into the stored rejects table by (filename, reason, pos).

    Only keys the table does not hold yet are appended, so repeating a run
    adds and changes nothing. Returns the rows this merge appended.
    """
    fresh = rejects.dropDuplicates(REJECT_KEY)
    stored = store.read()
    cond = None
    for c in REJECT_KEY:
        term = fresh[c].eqNullSafe(stored[c])
        cond = term if cond is None else cond & term
    to_add = fresh.join(stored.select(REJECT_KEY), cond, "left_anti")
    store.append(to_add, batch_id)
    return store.read_batches([batch_id])


def batch_ingest(
    docs: DataFrame,
    table: BatchTable,
    rejects_store: BatchTable | None = None,
    batch_id: str | None = None,
    log: BatchTable | None = None,
) -> IngestRun:
    """Append the invoice lines of the inbox files whose names are not loaded.

    Names already in the table load nothing, whatever their content, and are
    not parsed. A file with a fatal reject loads nothing; all lines of a run
    are one batch, visible at once after commit. Rejects are merged into
    ``rejects_store`` and the run's counts are added to ``log``. Running again
    over the same folder appends nothing, since every file that gave rows is
    now loaded.
    """
    batch_id = batch_id or new_batch_id()
    spark = docs.sparkSession
    # The names as committed now: later appends add folders this snapshot
    # does not list, so a recomputed partition sees the same loaded names.
    loaded = table.names(list(table.committed()))
    # Each new document is parsed once; its outcome, rejects and lines are all
    # read from this parse.
    parsed = extract.parse(docs.join(loaded, "filename", "left_anti")).persist()
    known = docs.join(loaded, "filename", "left_semi").select(
        "filename", F.lit(ingest.ALREADY_LOADED).alias("outcome"), F.lit(0).cast("long").alias("lines"),
        (edi.header_count(F.col("text")) > 1).alias("superseded"),
    )
    fresh = ingest.manifest_of(extract.document_outcomes_of(parsed).withColumn("_loaded", F.lit(None)))
    summary = ingest.ingest_run_summary(known.unionByName(fresh))
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    rejects = extract.rejects_of(parsed)
    if rejects_store is not None:
        rejects = upsert_rejects(rejects, rejects_store, batch_id)
    table.append(extract.invoice_lines_of(parsed), batch_id)
    parsed.unpersist()
    if log is not None:
        today = dt.datetime.now(dt.timezone.utc).date()
        log.append(summary.withColumn("run_date", F.lit(today)), batch_id)
    return IngestRun(batch_id, table.read_batches([batch_id]), rejects, summary)


def replay_nightly_ingests(arrivals: DataFrame, table: BatchTable, log: BatchTable) -> DataFrame:
    """Make up for nightly ingest runs that did not take place: one per day of arrival.

    All days are worked out together, with the result that one run after the
    other would have had. Appends the lines of each run to ``table`` as a batch
    of its own and one row per run to ``log``; returns these rows.
    """
    batch_id = new_batch_id()
    docs = inbox.daily_documents(arrivals)
    manifests = ingest.nightly_manifests(docs, table.names(list(table.committed()))).persist()
    chosen = manifests.where(F.col("outcome") == ingest.LOADED).select("filename", "run_date")
    table.append_each(extract.invoice_lines(docs.join(chosen, ["filename", "run_date"], "left_semi")), "run_date", f"{batch_id}-")
    log.append(ingest.ingest_run_summary(manifests, "run_date"), batch_id)
    manifests.unpersist()
    return log.read_batches([batch_id])


def update_findings_ledger(
    table: BatchTable, receipts: DataFrame, findings_ledger: VersionedTable, run_dates: list[dt.date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the month-end findings of nightly runs into the stored ledger; returns it with the state of each finding.

    Each run sees the invoice lines that were loaded by its date. Versions of the ledger are
    named after their last run, so a run that is repeated changes nothing.
    """
    current = findings_ledger.current()
    last = dt.date.fromisoformat(current.rsplit("=", 1)[1]) if current else dt.date.min
    fresh = sorted(d for d in set(run_dates) if d > last)
    if fresh:
        # Batches of nightly runs end in the date of their run.
        loaded_on = F.try_to_date(F.substring(BATCH_COLUMN, -10, 10))
        lines = table.read(with_ids=True).withColumn("loaded_on", loaded_on)
        found = ledger.findings_of_loads(lines, receipts, fresh, rules)
        last = fresh[-1]
        findings_ledger.write_version(ledger.add_runs(findings_ledger.read(), found), last.isoformat())
    return ledger.with_state(findings_ledger.read(), last, rules)


def supplier_reports(lines: DataFrame, receipts: DataFrame, as_of: dt.date, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write each supplier a report of the month-end findings on its own invoices; returns the rows of all."""
    found = disputes.findings_by_sender(findings_without_files(lines, receipts, as_of, MONTH_END, rules), lines, as_of, rules).persist()
    if found.isEmpty():
        return found
    disputes.write_supplier_reports(found, out_dir)
    found.unpersist()
    return disputes.read_supplier_reports(lines.sparkSession, out_dir)


def load_receipt_history(files: DataFrame, exports: BatchTable, rejects: BatchTable, history: VersionedTable) -> DataFrame:
    """Merge new receipt exports into the stored history of receipt lines; returns the history.

    ``exports`` keeps the lines of every good export, so that one that arrives late
    takes its place in time. Only snapshots with new exports are worked out again.
    """
    version = new_batch_id()
    known = exports.read_batches().select("file_id").unionByName(rejects.read_batches().select("file_id")).distinct()
    parsed = receipt_history.export_lines(files.join(known, "file_id", "left_anti")).persist()
    rejects.append(parsed.where("reason IS NOT NULL"), version)
    exports.append(receipt_history.good_lines(parsed), version)
    parsed.unpersist()
    touched = exports.read_batches([version]).select(*receipt_history.SNAPSHOT).distinct()
    changed = receipt_history.line_history(exports.read_batches().join(touched, receipt_history.SNAPSHOT, "left_semi"))
    kept = history.read().join(touched, receipt_history.SNAPSHOT, "left_anti")
    history.write_version(kept.unionByName(changed), version)
    return history.read()


def repair_invoice_table(docs: DataFrame, table: BatchTable, po_files: BatchTable | None = None) -> list[str]:
    """Replace the stored lines of files that were half loaded or have changed since; returns the batches written anew.

    Readers see all of a file's old lines or all of its new ones. Files that are
    not loaded yet are not added, and a file that cannot be read now keeps its
    stored lines, as do those of the table's read-only base. ``po_files``, the pairs
    that :func:`update_po_files` keeps, are mended first: a repair that stops
    in between finds the same files again.
    """
    changed = ingest.loaded_name_content_changed(docs, table.read_batches()).where("NOT rejected AND file_lines > 0")
    names = changed.select("filename").persist()
    fresh = extract.invoice_lines(docs.join(names, "filename", "left_semi"))
    if po_files is not None:
        po_files.replace_files(names, fresh.select("po_number", "filename").distinct())
    rewritten = table.replace_files(names, fresh)
    names.unpersist()
    return rewritten


def load_receipt_files(files: DataFrame, receipts: VersionedTable, rejects: BatchTable) -> DataFrame:
    """Build the receipts table anew from the warehouses' files; lines that cannot be used go to ``rejects``."""
    version = new_batch_id()
    lines = receipt_files.receipt_lines(files).persist()
    rejects.append(lines.where("reason IS NOT NULL"), version)
    receipts.write_version(receipt_files.latest_exports(lines), version)
    lines.unpersist()
    return receipts.read()


def ingest_inbox_folder(
    spark: SparkSession,
    inbox_dir: str,
    table: BatchTable,
    rejects_store: BatchTable,
    done_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> IngestRun:
    """Batch ingest straight from the inbox folder, then archive what was examined."""
    docs = inbox.read_inbox_folder(spark, inbox_dir, rules.inbox_glob).select("filename", "text")
    # The folder is listed once, by the reader: a file that lands later is neither read nor archived.
    examined = docs.inputFiles()
    run = batch_ingest(docs, table, rejects_store)
    if done_dir is not None:
        move_files(spark, examined, done_dir)
    return run


@dataclass
class ReconciliationRun:
    report: DataFrame
    status: DataFrame
    report_written: bool
    report_path: str


def reconciliation_run(
    lines: DataFrame,
    receipts: DataFrame,
    docs: DataFrame,
    loaded_receipt_files: DataFrame,
    as_of: dt.date,
    mode: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    po_files: DataFrame | None = None,
) -> ReconciliationRun:
    """Reconcile, write the report when there are findings, write the status row.

    The findings are stored once, without their long file lists, and so is the list
    of each of their POs. Sorting and counting read the narrow findings, and the
    lists are attached last. The lists name every file ever loaded for a PO; where
    ``lines`` hold the run's period only, ``po_files`` gives these pairs.
    """
    spark = lines.sparkSession
    out_dir = out_dir.rstrip("/")
    report_path = f"{out_dir}/report"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    found = stored(findings_without_files(lines, receipts, as_of, mode, rules), "findings")
    written = not found.isEmpty()
    report = spark.createDataFrame([], schemas.FINDINGS)
    if written:
        loads = lines if po_files is None else po_files
        lists = stored(files_by_po(loads.join(found.select("po_number").distinct(), "po_number", "left_semi")), "file_lists")
        if lists_are_small(lists):
            size = attach_lists(found, lists, small=True).agg(F.sum(F.octet_length("filename").cast("long"))).first()[0]
            parts = 1 + (size or 0) // REPORT_PART_BYTES
            write_report(found, report_path, complete=lambda rows: attach_lists(rows, lists, small=True), parts=parts)
            # In as many parts, so that whoever stores the rows never holds the lists of all findings in one task.
            ordered = found.repartitionByRange(parts, *report_order()).sortWithinPartitions(*report_order())
            report = attach_lists(ordered, lists, small=True)
        else:
            complete = attach_lists(found, lists, small=False)
            write_report(complete, report_path)
            report = report_rows(complete)
        report = report.select(schemas.FINDING_COLUMNS)
    status = run_status(inbox.file_count(docs), loaded_receipt_files, found, as_of)
    status_path = f"{out_dir}/status"
    status.withColumn("as_of", F.lit(as_of)).withColumn("mode", F.lit(mode)).write.json(status_path)
    stored_status = spark.read.schema(_STATUS_LOG).json(status_path)
    return ReconciliationRun(
        report, stored_status.select("status", "edi_files", "receipt_files", "findings"), written, report_path
    )


def update_po_files(table: BatchTable, po_files: BatchTable) -> DataFrame:
    """Add what was loaded into the invoice table since the last call to the stored pairs of PO and file; returns all pairs.

    The pairs of a batch are kept under its own id, so each batch is read once, and
    a call that stopped midway is made up for by the next one.
    """
    known = po_files.committed()
    if table.base_path is not None and BASE_BATCH not in known:
        po_files.append(table.read_base().select("po_number", "filename").distinct(), BASE_BATCH)
    fresh = [b for b in table.committed() if b not in known]
    if fresh:
        pairs = table.read_batches(fresh, with_ids=True).select("po_number", "filename", BATCH_COLUMN).distinct()
        po_files.append_each(pairs, BATCH_COLUMN)
    return po_files.read()


def reconcile_table(
    table: BatchTable,
    po_files: BatchTable,
    receipts: DataFrame,
    docs: DataFrame,
    loaded_receipt_files: DataFrame,
    as_of: dt.date,
    mode: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> ReconciliationRun:
    """Reconcile a stored invoice table, reading only the months of the run's period.

    Older lines matter for the file lists alone, which come from ``po_files``,
    see :func:`update_po_files`.
    """
    since = period_start(as_of, mode, rules) if table.month_of else None
    pairs = update_po_files(table, po_files)
    return reconciliation_run(
        table.read(since=since), receipts, docs, loaded_receipt_files, as_of, mode, out_dir, rules, po_files=pairs
    )


_STATUS_LOG = "status string, edi_files long, receipt_files long, findings long, as_of date, mode string"
