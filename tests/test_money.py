"""Rounding of money and ratios at their ties."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edimatch.functions.money import line_total, ratio_rounded, round_cents, utc_date


def test_rounding_ties(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.1250")), (1, Decimal("0.1350")), (-1, Decimal("0.1250"))],
        "q int, p decimal(18,4)",
    )
    rows = df.select(line_total(F.col("q"), F.col("p")).alias("even"), round_cents(F.col("q") * F.col("p")).alias("up")).collect()
    assert [(str(r.even), str(r.up)) for r in rows] == [("0.12", "0.13"), ("0.14", "0.14"), ("-0.12", "-0.13")]


def test_ratio_rounded_exact(spark):
    cases = [
        ("1.00", "8.00", 0.125),
        ("0.05", "100.00", 0.001),
        ("0.04", "100.00", 0.0),
        ("-10.00", "50.00", 0.2),
        ("10.00", "-50.00", -0.2),
        ("0.05", "-100.00", -0.001),
        ("1.00", "0.00", None),
        ("2.00", "3.00", 0.667),
    ]
    df = spark.createDataFrame(
        [(Decimal(a), Decimal(b)) for a, b, _ in cases] + [(Decimal("1.00"), None)], "a decimal(18,2), b decimal(18,2)"
    )
    got = [r.x for r in df.select(ratio_rounded(F.col("a"), F.col("b"), 3).alias("x")).collect()]
    assert got == [c for _, _, c in cases] + [None]


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 12, 23, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 12, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
