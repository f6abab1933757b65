"""Results do not depend on row order or partitioning of the inputs."""

from __future__ import annotations

from compare import spark_rows
from pyspark.sql import functions as F

from edimatch.operators import findings as FF
from edimatch.sources import inbox
from edimatch.sources.tables import Tables


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_file_scan_independent_of_order(spark, sf001):
    raw = Tables(spark, sf001).edi_inbox()
    base = spark_rows(inbox.documents(raw))
    for n in (1, 3, 7):
        assert spark_rows(inbox.documents(_shuffled(raw, n))) == base


def test_findings_independent_of_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    lines, receipts = t.invoice_lines(), t.receipts()
    base = spark_rows(FF.findings(lines, receipts, "2026-12-24", "month_end"))
    got = spark_rows(FF.findings(_shuffled(lines, 5), _shuffled(receipts, 3), "2026-12-24", "month_end"))
    assert sum(base.values()) > 0 and got == base
