"""Indicators, rounding and ratios with well-defined results for missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than every number."""
    return F.nanvl(value, F.lit(None))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def share(condition: Column) -> Column:
    """Aggregate: the fraction of all rows in a group for which ``condition`` is true."""
    return F.avg(flag(condition))


def round_scaled(value: Column, digits: int) -> Column:
    """Scale the double by ``10 ** digits``, round half to even and scale back, as NumPy does.

    ``round`` and ``bround`` use the decimal representation instead, so they break many ties
    differently. Half of all engagement scores fall on such a tie.
    """
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to whole hundredths so that sums are independent of row order."""
    return F.rint(value * 100)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` values that sum to ``total`` hundredths, to three decimals."""
    return F.rint(F.try_divide(total * 10, count)) / 1000


def lift_pct(baseline: Column, candidate: Column) -> Column:
    """Return the percent change from ``baseline``: infinite if it is 0, null if both are 0."""
    is_change_from_zero = (baseline == 0) & (candidate != 0)
    return F.when(is_change_from_zero, candidate * float("inf")).otherwise(
        F.try_divide(candidate - baseline, baseline) * 100
    )
