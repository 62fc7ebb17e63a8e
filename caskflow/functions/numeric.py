"""Numeric expressions: exact money, guarded ratios and half-away-from-zero rounding.

Money stays decimal while it is summed so that partitioning can never change a total.
Ratios are taken in doubles from explicit casts, and every divisor is guarded, since Spark
runs in ANSI mode and a bare division by zero fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast a decimal amount to decimal(38,2)."""
    return _col(c).cast(MONEY)


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def ratio(num: str | Column, den: str | Column, scale: float | None = None) -> Column:
    """num / den in doubles, times ``scale`` if given; null when den is null or 0."""
    n, d = as_double(num), as_double(den)
    value = n / d
    if scale is not None:
        value = value * F.lit(float(scale))
    return F.when(d != 0, value)


def percent_of(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in doubles (scale applied first); null when den is null or 0."""
    n, d = as_double(num), as_double(den)
    return F.when(d != 0, F.lit(100.0) * n / d)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Computed as sign(x) * floor(|x| * 10^p + 0.5) / 10^p so that the same IEEE operations
    give the same digits on any engine; adding 0.0 turns a negative zero into zero.
    """
    x = as_double(c)
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def round_money(c: str | Column, places: int = 2) -> Column:
    """Round a decimal exactly, half away from zero, keeping decimal(38,2)."""
    return F.round(_col(c), places).cast(MONEY)


def micro_units(c: str | Column) -> Column:
    """A double as an exact count of millionths, rounded half away from zero."""
    x = as_double(c)
    return (F.signum(x) * F.floor(F.abs(x) * F.lit(1e6) + F.lit(0.5))).cast("decimal(38,0)")


def exact_sum(c: str | Column) -> Column:
    """Sum of a derived double (an allocation, an unsold value) to the nearest millionth.

    Summing floating point values gives digits that depend on row order, and so on how
    rows were partitioned; summing exact millionths does not. Null when no value."""
    return F.sum(micro_units(c)).cast("double") / F.lit(1e6)
