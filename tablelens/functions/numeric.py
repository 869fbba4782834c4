"""Numeric helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero.

    Spark's ``round`` converts a double through its shortest decimal text and
    rounds that half-up, so 2.675 becomes 2.68 and -2.675 becomes -2.68.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, places)


def money_sum(col: str) -> Column:
    """Sum of an amount column without the drift that adding doubles builds up.

    Amounts of up to four decimals are added as decimals. If any amount has
    more, is not finite or is too large for that, all are added as doubles.
    """
    exact = F.col(col).try_cast("decimal(18,4)")
    inexact = F.col(col).isNotNull() & ~exact.cast("double").eqNullSafe(F.col(col))
    return F.when(F.count_if(inexact) > 0, F.sum(col)).otherwise(F.sum(exact).cast("double"))


def safe_rate(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded, or 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        round_half_up(numerator / denominator, places)
    )


def as_rate_decimal(col: Column) -> Column:
    """A 4-place rate as an exact decimal, for threshold tests without float error."""
    return F.round(col, 4).cast("decimal(12,4)")
