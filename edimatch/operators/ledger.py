"""A ledger of findings over many runs: since when each is open, and which are settled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.functions.money import MONEY, WIDE_MONEY, round_cents
from edimatch.operators.eligibility import eligible_invoice_lines
from edimatch.operators.findings import IDENTITY, findings_of_pairs
from edimatch.operators.match import match
from edimatch.operators.totals import PRICE_N, PRICE_SUM, period_start, receipt_totals
from edimatch.rules import DEFAULT_RULES, MONTH_END, Rules
from edimatch.schemas import INVOICE_GROUP_KEYS

OPEN, OUT_OF_PERIOD, RESOLVED = "OPEN", "OUT_OF_PERIOD", "RESOLVED"


def _group_versions(lines: DataFrame, start: dt.date, rules: Rules) -> DataFrame:
    """Totals of invoice groups each time that a run loaded further lines of them.

    A version holds from its ``loaded_on`` until ``replaced_on``. So a group is
    worked out once for all runs that find it unchanged.
    """
    sums = {"quantity": F.col("quantity"), "_total": F.col("quantity") * F.col("unit_price"), PRICE_SUM: F.col("unit_price")}
    loads = (
        eligible_invoice_lines(lines, rules)
        .where(F.col("date") >= F.lit(start))
        # One exchange serves the totals and the versions; few lines share a group, so totals made before it would only take memory.
        .repartition(*INVOICE_GROUP_KEYS)
        .groupBy(*INVOICE_GROUP_KEYS, "loaded_on")
        .agg(*[F.sum(c).alias(name) for name, c in sums.items()], F.count(F.lit(1)).alias("line_count"), F.count("unit_price").alias(PRICE_N))
    )
    order = Window.partitionBy(*INVOICE_GROUP_KEYS).orderBy(F.col("loaded_on").asc_nulls_first())
    so_far = {name: F.sum(name).over(order).cast(loads.schema[name].dataType) for name in [*sums, "line_count", PRICE_N]}
    return loads.select(*INVOICE_GROUP_KEYS, "loaded_on", F.lead("loaded_on").over(order).alias("replaced_on"), *[c.alias(n) for n, c in so_far.items()]).select(
        *INVOICE_GROUP_KEYS, "loaded_on", "replaced_on", F.col("quantity").cast("long").alias("quantity"),
        F.try_divide(F.col(PRICE_SUM).cast("double"), F.col(PRICE_N).cast("double")).alias("unit_price"),
        round_cents(F.col("_total")).cast(MONEY).alias("total"), "line_count", PRICE_SUM, PRICE_N,
    )


def findings_of_loads(lines: DataFrame, receipts: DataFrame, run_dates: list[dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month-end findings of runs that each saw only the lines loaded by then, without file lists.

    ``lines`` have a further column ``loaded_on``: the date of the run that loaded
    them, or null for those stored before. ``run_as_of`` precedes the report columns.
    """
    runs = sorted(set(run_dates))
    groups = _group_versions(lines, period_start(runs[0], MONTH_END, rules), rules)
    pairs = match(groups, receipt_totals(receipts, rules, keep_exact=True), rules)

    def saw(run: Column) -> Column:
        return (F.col("loaded_on").isNull() | (F.col("loaded_on") <= run)) & (F.col("replaced_on").isNull() | (run < F.col("replaced_on")))

    return findings_of_pairs(pairs, runs, MONTH_END, rules, saw)


def add_runs(ledger: DataFrame, found: DataFrame) -> DataFrame:
    """The ledger with the findings of later runs merged in.

    ``found`` has ``run_as_of`` and the report columns. ``diff`` is that of the last run
    that reported the finding.
    """
    runs = found.groupBy(*IDENTITY, "run_as_of").agg(F.sum("diff").cast(WIDE_MONEY).alias("diff"))
    fresh = runs.select(*IDENTITY, F.col("run_as_of").alias("first_run"), F.col("run_as_of").alias("last_run"), F.lit(1).cast("long").alias("runs"), "diff")
    return (
        ledger.unionByName(fresh)
        .groupBy(*IDENTITY)
        .agg(
            F.min("first_run").alias("first_run"),
            F.max(F.struct("last_run", "diff")).alias("_last"),
            F.sum("runs").alias("runs"),
        )
        .select(*IDENTITY, "first_run", "_last.last_run", "runs", "_last.diff")
    )


def with_state(ledger: DataFrame, last_run: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``state``: OPEN if the last run reported the finding, OUT_OF_PERIOD if it no longer looked, else RESOLVED."""
    start = period_start(last_run, MONTH_END, rules)
    state = (
        F.when(F.col("last_run") == F.lit(last_run), OPEN)
        .when(F.col("edi_date") < F.lit(start), OUT_OF_PERIOD)
        .otherwise(RESOLVED)
    )
    return ledger.withColumn("state", state)
