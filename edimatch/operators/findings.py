"""Findings of a reconciliation run: the 20 report columns.

The plan is one lazy DataFrame: eligible invoice lines of the period are
totalled per group, receipts per group, the groups are matched, gated,
labelled and measured, and the file list of each reported PO is attached.
Daily runs keep only invoices dated on the newest receipt day; that filter is
applied to the invoice lines before any aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.operators.discrepancy import labelled, variance_columns, with_gate
from edimatch.operators.match import MATCH_COLUMNS, match
from edimatch.operators.totals import files_by_po, invoice_groups, latest_receipt_date, period_start, receipt_totals
from edimatch.rules import DAILY, DEFAULT_RULES, MONTH_END, MODES, Rules, to_date
from edimatch.schemas import FINDING_COLUMNS, PAIR_KEYS


def matched_pairs(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    mode: str = MONTH_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Invoice groups of the run's period paired with their receipt groups.

    Keeps the exact price sums needed by the gate and the labels.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if mode == DAILY:
        latest = latest_receipt_date(receipts).scalar()
        lines = lines.where(F.col("date") == latest)
        # One day's invoices concern few POs: only their receipts are totalled.
        receipts = receipts.join(lines.select("po_number").distinct(), "po_number", "left_semi")
    inv = invoice_groups(lines, as_of, mode, rules, keep_exact=True)
    rec = receipt_totals(receipts, rules, keep_exact=True)
    return match(inv, rec, rules)


def invoice_receipt_match(
    lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Month-end invoice groups with every partner receipt group, ``po_`` prefixed."""
    return matched_pairs(lines, receipts, as_of, MONTH_END, rules).select(MATCH_COLUMNS)


def discrepancy_gate(
    lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each month-end pair with the five gate conditions and whether it passes."""
    pairs = with_gate(matched_pairs(lines, receipts, as_of, MONTH_END, rules), as_of, rules)
    return pairs.select(*PAIR_KEYS, "g1", "g2", "g3", "g4", "g5", "passes")


def labelled_pairs(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    mode: str = MONTH_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Gated pairs with their finding label and variance measures."""
    pairs = matched_pairs(lines, receipts, as_of, mode, rules)
    return labelled(pairs, as_of, rules).withColumns(variance_columns())


def finding_labels(
    lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Month-end pairs that pass the gate, with the first matching label."""
    return labelled_pairs(lines, receipts, as_of, MONTH_END, rules).select(*PAIR_KEYS, "finding")


def variance_measures(
    lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Money difference of each labelled month-end pair."""
    return labelled_pairs(lines, receipts, as_of, MONTH_END, rules).select(*PAIR_KEYS, "diff", "diff_pct")


def _attach_files(found: DataFrame, lines: DataFrame, since: dt.date, ordered: bool = False) -> DataFrame:
    """Join the file list of each PO to findings on invoices dated from ``since`` on, with ``ordered`` in report order.

    Only POs invoiced since then can be reported. Choosing the reported ones themselves
    would need a second run of the whole reconciliation plan.
    """
    invoiced = lines.where(F.col("date") >= F.lit(since)).select("po_number").distinct()
    lists = files_by_po(lines.join(invoiced, "po_number", "left_semi"))
    small = lists_are_small(lists)
    if ordered and small:
        # Sorted without their lists, which are far longer than the rest of a finding.
        return attach_lists(report_rows(found), lists, small)
    complete = attach_lists(found, lists, small)
    return report_rows(complete) if ordered else complete


def findings(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    mode: str = DAILY,
    rules: Rules = DEFAULT_RULES,
    ordered: bool = False,
) -> DataFrame:
    """The findings of a run in the 20 report columns, with ``ordered`` in report order.

    PO-side columns are NULL when no receipt matched. The file list covers
    every loaded file of the PO, with no eligibility filter or period.
    """
    found = findings_without_files(lines, receipts, as_of, mode, rules)
    return _attach_files(found, lines, period_start(as_of, mode, rules), ordered).select(FINDING_COLUMNS)


def with_file_lists(found: DataFrame, lines: DataFrame, since: dt.date) -> DataFrame:
    """Add the ``filename`` column (all files of the PO) in report column order; findings are dated from ``since`` on.

    A PO with many files repeats a long list on every finding, so callers
    that keep findings around keep them without it and add it last.
    """
    return _attach_files(found, lines, since).select(FINDING_COLUMNS)


#: File lists up to this size together are sent to all executors.
BROADCAST_BYTES = 64 << 20


def lists_are_small(lists: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the file lists of :func:`files_by_po` can be sent to all executors.

    Many findings share a list, so the lists are far smaller than the findings with
    their lists.
    """
    size = F.octet_length("filenames").cast("long") + F.octet_length("po_number")
    return lists.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] <= limit


#: Settings with which a Parquet file holds a long text once, not with every row that repeats it,
#: and with which its writer looks at the size of what it has gathered after every few rows.
LONG_TEXTS_IN_PARQUET = {
    "parquet.dictionary.page.size": str(64 << 20),
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.check.estimate": "false",
    "parquet.block.size.row.check.min": "10",
    "parquet.block.size.row.check.max": "10",
}


def attach_lists(found: DataFrame, lists: DataFrame, small: bool) -> DataFrame:
    """Add the file lists to findings; ``small`` lists are sent to them, so that the findings keep their order."""
    files = lists.withColumnRenamed("filenames", "filename")
    for option, value in LONG_TEXTS_IN_PARQUET.items():
        found.sparkSession.conf.set(option, value)
    if not small:
        return found.join(files, "po_number", "left")
    # The optimizer drops a sort below a join, unless a test it cannot work out beforehand lies between.
    return found.where(F.spark_partition_id() >= 0).join(F.broadcast(files), "po_number", "left")


def findings_without_files(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    mode: str = DAILY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The first 19 report columns of the findings."""
    return labelled_pairs(lines, receipts, as_of, mode, rules).select(*_report_select())


def _report_select():
    return [
        "po_number",
        F.col("po_status").alias("status"),
        "finding",
        F.col("date").alias("edi_date"),
        "po_date",
        "sku",
        F.col("measure_unit").alias("edi_measure_unit"),
        "po_measure_unit",
        "po_uom_quantity",
        F.col("quantity").alias("edi_qty"),
        "po_received",
        "po_remaining",
        F.col("po_quantity").alias("po_qty"),
        F.col("unit_price").alias("edi_unit_price"),
        "po_unit_price",
        F.col("total").alias("edi_total"),
        "po_real_total",
        "diff",
        "diff_pct",
    ]


REPORT_ORDER = [
    "edi_date",
    "po_number",
    "sku",
    "edi_measure_unit",
    "status",
    "po_date",
    "po_measure_unit",
]


def report_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in REPORT_ORDER]


def report_rows(found: DataFrame) -> DataFrame:
    """Findings in report order: date, PO, then the remaining group keys.

    Ascending with NULLs first; strings compare by code point.
    """
    return found.orderBy(*report_order())


def findings_by_label(lines: DataFrame, receipts: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count and total the findings of both modes per label.

    Groups, pairs and labels do not depend on the period, and the daily
    period (from ``as_of`` minus the look-back) lies inside the month-end
    period, so the daily findings are the month-end findings dated on the
    newest receipt day within the daily period. One reconciliation serves
    both modes; file lists are not needed for counts.
    """
    as_of = to_date(as_of)
    month_end = findings_without_files(lines, receipts, as_of, MONTH_END, rules)
    latest = latest_receipt_date(receipts).scalar()
    is_daily = (F.col("edi_date") >= F.lit(period_start(as_of, DAILY, rules))) & (F.col("edi_date") == latest)
    modes = F.when(is_daily, F.array(F.lit(MONTH_END), F.lit(DAILY))).otherwise(F.array(F.lit(MONTH_END)))
    both = month_end.withColumn("mode", F.explode(modes))
    return both.groupBy("mode", "finding").agg(
        F.count(F.lit(1)).alias("findings"),
        F.sum("edi_total").cast("decimal(28,2)").alias("edi_total"),
        F.sum("diff").cast("decimal(28,2)").alias("diff"),
    )


IDENTITY = [
    "po_number",
    "finding",
    "sku",
    "edi_date",
    "edi_measure_unit",
    "status",
    "po_date",
    "po_measure_unit",
]


def _identity_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = None
    for c in IDENTITY:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right.select(IDENTITY), cond, "left_anti")


def _two_runs(lines, receipts, as_of, prev_as_of, mode, rules):
    as_of = to_date(as_of)
    prev = to_date(prev_as_of) if prev_as_of is not None else as_of - dt.timedelta(days=1)
    both = findings_for_runs(lines, receipts, [as_of, prev], mode, rules)

    def run(d):
        return both.where(F.col("run_as_of") == F.lit(d)).drop("run_as_of")

    return run(as_of), run(prev), period_start(min(as_of, prev), mode, rules)


def findings_new_since(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    prev_as_of: dt.date | str | None = None,
    mode: str = DAILY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Findings at ``as_of`` whose identity the run at ``prev_as_of`` did not report.

    The identity is PO, label, SKU, invoice date and unit, status, receipt
    date and unit, with NULLs equal. Repeats of a new identity all stay.
    """
    current, previous, since = _two_runs(lines, receipts, as_of, prev_as_of, mode, rules)
    return with_file_lists(_identity_anti_join(current, previous), lines, since)


def findings_resolved_since(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: dt.date | str,
    prev_as_of: dt.date | str | None = None,
    mode: str = DAILY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Findings of the run at ``prev_as_of`` that the run at ``as_of`` no longer reports."""
    current, previous, since = _two_runs(lines, receipts, as_of, prev_as_of, mode, rules)
    return with_file_lists(_identity_anti_join(previous, current), lines, since)


def findings_for_runs(
    lines: DataFrame,
    receipts: DataFrame,
    run_dates: list[dt.date],
    mode: str = MONTH_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The findings of several runs of one mode, without file lists.

    ``run_as_of`` precedes the first 19 report columns. Groups, pairs,
    labels and variances do not depend on the run date; only the period and
    the missing-PO grace test do. So the tables are reconciled once over the
    earliest run's period and each pair is repeated for the runs whose period
    covers its date (a generator over the given dates, no join), with the
    gate evaluated per run.
    """
    run_dates = sorted({to_date(d) for d in run_dates})
    pairs = matched_pairs(lines, receipts, run_dates[0], mode, rules)
    return findings_of_pairs(pairs, run_dates, mode, rules)


def findings_of_pairs(
    pairs: DataFrame,
    run_dates: list[dt.date],
    mode: str = MONTH_END,
    rules: Rules = DEFAULT_RULES,
    saw: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Findings of matched pairs in each run whose period covers them, without file lists.

    ``saw``, given a run's date, tells whether that run saw the pair at all.
    """

    def concerned(run: Column) -> Column:
        covered = run["start"] <= F.col("date")
        return covered if saw is None else covered & saw(run["run_as_of"])

    runs = F.array(
        *[
            F.struct(F.lit(d).alias("run_as_of"), F.lit(period_start(d, mode, rules)).alias("start"))
            for d in run_dates
        ]
    )
    per_run = (
        pairs.withColumn("_run", F.explode(F.filter(runs, concerned)))
        .withColumn("run_as_of", F.col("_run.run_as_of"))
        .drop("_run")
    )
    found = labelled(per_run, F.col("run_as_of"), rules).withColumns(variance_columns())
    return found.select("run_as_of", *_report_select())


def month_end_history(
    lines: DataFrame,
    receipts: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Month-end findings for every first-of-month from ``first_month`` to ``last_month``.

    Each run reads the same tables; ``run_month`` precedes the 20 columns.
    All runs share one reconciliation (:func:`findings_for_runs`).
    """
    months = []
    m = first_month.replace(day=1)
    while m <= last_month:
        months.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    empty_range = not months
    narrow = findings_for_runs(lines, receipts, months or [first_month.replace(day=1)], MONTH_END, rules)
    narrow = narrow.withColumnRenamed("run_as_of", "run_month")
    out = _attach_files(narrow, lines, period_start(first_month, MONTH_END, rules)).select("run_month", *FINDING_COLUMNS)
    return out.where(F.lit(False)) if empty_range else out


def findings_sql(as_of_literal: str, mode: str) -> str:
    """The findings of a run as a DuckDB statement over the two tables.

    ``as_of_literal`` is a SQL DATE literal. The statement lives in
    ``findings.sql`` beside this module.
    """
    from importlib.resources import files

    text = files("edimatch.operators").joinpath("findings.sql").read_text()
    return text.format(as_of=as_of_literal, mode=f"'{mode}'")
