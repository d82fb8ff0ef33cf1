"""Decimal money helpers. Amounts stay decimal; only ratios become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import AMOUNT


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT)


def amount_or_zero(c: Column | str) -> Column:
    """A decimal(18,2) amount with null read as 0.00."""
    return F.coalesce(col_(c).cast(AMOUNT), zero_amount())


def sum_amount(c: Column | str) -> Column:
    """Sum of an amount column, nulls counting as 0, as decimal(18,2)."""
    return F.coalesce(F.sum(amount_or_zero(c)), zero_amount()).cast(AMOUNT)


def ratio(numerator: Column | str, denominator: Column | str, default: float = 0.0) -> Column:
    """numerator / denominator as a double; ``default`` when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double")),
        F.lit(default),
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double, 0 when whole is 0."""
    return F.coalesce(
        F.try_divide(col_(part).cast("double") * F.lit(100.0), col_(whole).cast("double")),
        F.lit(0.0),
    )


def mean_as_double(c: Column | str) -> Column:
    """Mean of a column as a double, computed as sum / count (decimal sums stay exact)."""
    return F.try_divide(F.sum(col_(c)).cast("double"), F.count(col_(c)).cast("double"))
