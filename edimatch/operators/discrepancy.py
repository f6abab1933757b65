"""The discrepancy gate, the finding labels and the variance measures.

All tests on mean prices are cross-multiplied with the exact decimal sums
and counts, so a 3 percent threshold is decided exactly. A NULL operand or a
zero divisor makes a test false.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch import rules as R
from edimatch.functions.money import MONEY, ratio_rounded
from edimatch.operators.totals import PRICE_N, PRICE_SUM
from edimatch.rules import DEFAULT_RULES, Rules, to_date


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


class _Symbols:
    """Column handles for the symbols of the rules (built when used)."""

    def __init__(self) -> None:
        self.iq = F.col("quantity")
        self.it = F.col("total")
        self.n = F.col("line_count")
        self.isum = F.col(PRICE_SUM)
        self.icnt = F.col(PRICE_N)
        self.u = F.col("po_uom_quantity")
        self.rev = F.col("po_rev_quantity")
        self.oq = F.col("po_quantity")
        self.rem = F.col("po_remaining")
        self.rsum = F.col(f"po_{PRICE_SUM}")
        self.rcnt = F.col(f"po_{PRICE_N}")
        self.unmatched = F.col("po_sku").isNull()


def _price_off(delta: Column, base: Column, rules: Rules) -> Column:
    """``|delta / base| >= tolerance`` decided without division.

    Compared as a difference with zero: Spark compares two decimals of
    different scales at the smaller scale when their common type would
    exceed 38 digits, while a subtraction keeps the larger scale.
    """
    lhs = F.abs(delta) * F.lit(rules.price_tolerance_den)
    rhs = F.abs(base) * F.lit(rules.price_tolerance_num)
    return (lhs - rhs) >= 0


def gate_columns(as_of: dt.date | str | Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The five gate conditions g1..g5 as never-NULL booleans.

    ``as_of`` is a date, or a date column when rows belong to different runs.
    """
    s = _Symbols()
    balanced = s.iq == s.rev * s.u
    means_known = (s.icnt > 0) & (s.rcnt > 0) & (s.isum != 0)
    # (rp - ip*u) / ip with rp = rsum/rcnt and ip = isum/icnt
    g3_delta = s.rsum * s.icnt - s.isum * s.u * s.rcnt
    g3_base = s.rcnt * s.isum
    if isinstance(as_of, Column):
        cutoff = F.date_sub(as_of, rules.missing_po_grace_days)
    else:
        cutoff = F.lit(to_date(as_of) - dt.timedelta(days=rules.missing_po_grace_days))
    return {
        "g1": _false_if_null(s.iq != s.rev * s.u),
        "g2": _false_if_null(balanced & (s.oq * s.u != s.iq)),
        "g3": _false_if_null(balanced & means_known & _price_off(g3_delta, g3_base, rules)),
        "g4": _false_if_null(s.unmatched & (F.col("date") < cutoff)),
        "g5": _false_if_null(
            (F.col("po_status") == F.lit(rules.cancelled_status)) & (s.it != 0)
        ),
    }


def with_gate(pairs: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add g1..g5 and ``passes`` (any of the five) to matched pairs."""
    gates = gate_columns(as_of, rules)
    out = pairs.withColumns(gates)
    return out.withColumn("passes", F.col("g1") | F.col("g2") | F.col("g3") | F.col("g4") | F.col("g5"))


def finding_label(rules: Rules = DEFAULT_RULES) -> Column:
    """The first rule that holds names the finding; NULL when none does."""
    s = _Symbols()
    ordered = s.oq * s.u
    # rev * rp != it with rp = rsum / rcnt
    r4 = (ordered != s.iq) & (s.rcnt > 0) & ((s.rev * s.rsum - s.it * s.rcnt) != 0)
    # (rp*oq - ip*iq) / (ip*iq) with both means as exact fractions
    r5_delta = s.rsum * s.oq * s.icnt - s.isum * s.iq * s.rcnt
    r5_base = s.rcnt * s.isum * s.iq
    r5 = (s.icnt > 0) & (s.rcnt > 0) & (s.isum * s.iq != 0) & _price_off(r5_delta, r5_base, rules)
    r6 = (s.rev == s.oq) & (s.iq == s.oq) & (s.rem < 0)
    return (
        F.when(s.unmatched, F.lit(R.NOT_FOUND))
        .when(
            _false_if_null((F.col("po_status") == F.lit(rules.cancelled_status)) & (s.it != 0)),
            F.lit(R.CANCELLED_WITH_INVOICE),
        )
        .when(_false_if_null(s.n > 1), F.lit(R.DUPLICATE_PO))
        .when(
            _false_if_null(r4),
            F.when(s.iq < ordered, F.lit(R.SHORTAGE)).otherwise(F.lit(R.OVERAGE)),
        )
        .when(_false_if_null(r5), F.lit(R.PRICE_DIFFERENCE))
        .when(_false_if_null(r6), F.lit(R.NEGATIVE_REMAINING))
        .when(_false_if_null(F.col("po_sku") == F.lit(rules.deleted_sku)), F.lit(R.DELETED_SKU))
    )


def labelled(pairs: DataFrame, as_of: dt.date | str | Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pairs that pass the gate and get a label, with column ``finding``."""
    gates = gate_columns(as_of, rules)
    passes = gates["g1"] | gates["g2"] | gates["g3"] | gates["g4"] | gates["g5"]
    return (
        pairs.where(passes)
        .withColumn("finding", finding_label(rules))
        .where(F.col("finding").isNotNull())
    )


def variance_columns() -> dict[str, Column]:
    """``diff`` = total - po_real_total; ``diff_pct`` = |diff| / po_real_total to 3 places."""
    it = F.col("total")
    rt = F.col("po_real_total")
    return {
        "diff": (it - rt).cast(MONEY),
        "diff_pct": ratio_rounded(it - rt, rt, 3),
    }
