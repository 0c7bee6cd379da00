"""Exact quantiles from value counts.

Spark's ``percentile`` and ``median`` buffer all distinct values of a group in one task's memory.
These functions instead count the values and locate quantiles from the cumulative counts.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.scaling.ordered import OrderedGroups, RunningAggregate
from promptmill.scaling.scratch import materialize

MAX_COLLECTED_VALUES = 1_000
_VALUE_BANDS = 500


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count each non-null value per group, returning ``keys``, ``value`` and ``count``."""
    return df.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count()


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute quantiles per group from :func:`value_counts`, one column per named probability.

    Quantiles are linearly interpolated between adjacent values, so 0.5 is the standard median.
    ``also`` lists additional aggregates of ``value`` and ``count`` to compute in the same pass.
    """
    counts = materialize(counts.select(*keys, "value", "count"))
    # Each group's total row has a null value and sorts first, so a running max propagates the
    # total to the other rows without a join.
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    with_totals = counts.unionByName(totals, allowMissingColumns=True)
    ranked = (
        OrderedGroups.of(
            with_totals, keys, [F.asc_nulls_first("value")], sized_by=counts
        )
        .with_columns(
            size=RunningAggregate(F.max, "total"),
            so_far=RunningAggregate(F.sum, "count"),
        )
        .rows()
    )
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(*quantiles, *also)


def _quantile(probability: float) -> Column:
    position = (F.col("size") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("so_far") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def median_of_counts(counts: DataFrame) -> float | None:
    """Return the exact median of ungrouped :func:`value_counts`, or None if there are no values.

    Low-cardinality counts, such as those of a rating scale, are collected to the driver. Above
    ``MAX_COLLECTED_VALUES`` distinct values, the median is computed on the cluster.
    """
    histogram = sorted(counts.select("value", "count").take(MAX_COLLECTED_VALUES + 1))
    if not histogram:
        return None
    if len(histogram) > MAX_COLLECTED_VALUES:
        single_group = counts.withColumn("everything", F.lit(True))
        return exact_quantiles(single_group, ["everything"], {"median": 0.5}).first()[
            "median"
        ]
    cumulative = list(accumulate(count for _, count in histogram))
    median_indices = ((cumulative[-1] - 1) // 2, cumulative[-1] // 2)
    return (
        sum(
            histogram[bisect_right(cumulative, index)]["value"]
            for index in median_indices
        )
        / 2
    )


def running_medians(counts: DataFrame, last_step: int) -> DataFrame:
    """Compute the exact cumulative ``median`` at each ``step`` through ``last_step``.

    ``counts`` is the output of :func:`value_counts` grouped by an integer ``step``.
    """
    counts = materialize(counts.select("step", "value", "count"))
    if counts.select("value").distinct().count() <= _VALUE_BANDS:
        cumulative = _cumulative_counts(counts, "value", last_step)
    else:
        cumulative = _cumulative_counts_by_band(counts, last_step)
    return exact_quantiles(cumulative, ["step"], {"median": 0.5})


def _cumulative_counts_by_band(counts: DataFrame, last_step: int) -> DataFrame:
    """Compute median-preserving cumulative counts without exploding every value across steps.

    Values are bucketed into bands, and only the band counts are exploded. Each step then expands
    just the bands that contain its median into individual values.
    """
    discretizer = QuantileDiscretizer(
        numBuckets=_VALUE_BANDS, inputCol="value", outputCol="band"
    )
    banded = discretizer.fit(counts).transform(counts)
    band_counts = banded.groupBy("step", "band").agg(F.sum("count").alias("count"))
    window = Window.partitionBy("step")
    cumulative = F.sum("count").over(window.orderBy("band"))
    total = F.sum("count").over(window)
    # For a band entirely below or above the median, only the count matters.
    is_below = cumulative * 2 < total
    is_above = (cumulative - F.col("count")) * 2 > total
    sentinel = F.when(is_below, -math.inf).when(is_above, math.inf)
    bands = _cumulative_counts(band_counts, "band", last_step).withColumn(
        "value", sentinel
    )
    # At most two rows per step, so small enough to broadcast.
    median_bands = bands.filter(F.isnull("value")).select(
        "band", F.col("step").alias("until")
    )
    median_band_counts = (
        banded.join(F.broadcast(median_bands), "band")
        .filter("step <= until")
        .groupBy(F.col("until").alias("step"), "value")
        .agg(F.sum("count").alias("count"))
    )
    return median_band_counts.unionByName(
        bands.filter(F.isnotnull("value")).drop("band")
    )


def _cumulative_counts(counts: DataFrame, key: str, last_step: int) -> DataFrame:
    """Return each key's cumulative ``count`` at every step from its first through ``last_step``."""
    window = Window.partitionBy(key).orderBy("step")
    end_step = F.coalesce(F.lead("step").over(window) - 1, F.lit(last_step))
    cumulative = counts.withColumns(
        {"count": F.sum("count").over(window), "until": end_step}
    )
    return cumulative.select(
        F.explode(F.sequence("step", "until")).alias("step"), key, "count"
    )
