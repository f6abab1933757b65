"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PRICE = "decimal(18,4)"
WIDE_MONEY = "decimal(28,2)"


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price, rounded half to even to cents (0.125 -> 0.12)."""
    return F.bround(quantity * unit_price, 2).cast(MONEY)


def line_total_fits(quantity: Column, unit_price: Column) -> Column:
    """True when the total of a line can be stored as money."""
    return F.bround(quantity * unit_price, 2).try_cast(MONEY).isNotNull()


def mean(amount: str) -> Column:
    """Plain mean of the non-null values, as a double; NULL when there are none."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))


def round_cents(amount: Column, type_name: str = MONEY) -> Column:
    """Round half away from zero to cents."""
    return F.round(amount, 2).cast(type_name)


def integral_divide(a: Column, b: Column) -> Column:
    """SQL ``a div b``: the exact quotient truncated toward zero, as a long."""
    return F.call_function("div", a, b)


def ratio_rounded(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both operands are decimals. The quotient comes from integer division on
    the exact values, so no intermediate rounding can decide a tie. NULL when
    either operand is NULL or the denominator is zero.
    """
    scale = 10**places
    num = F.abs(numerator)
    den = F.abs(denominator)
    # floor((2 * scale * |n| + |d|) / (2 * |d|)) is |n / d| * scale rounded half up.
    magnitude = integral_divide(num * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(denominator < 0, -magnitude).otherwise(magnitude)
    return F.when(
        denominator.isNull() | numerator.isNull() | (denominator == 0),
        F.lit(None).cast("double"),
    ).otherwise(signed.cast("double") / F.lit(float(scale)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(integral_divide(micros - F.pmod(micros, day), day).cast("int"))
