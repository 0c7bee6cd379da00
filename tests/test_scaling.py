"""Tests that the skew mitigation utilities distribute hot keys without changing results."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptmill.operators.time_order import rank_by_time, sort_by_time
from promptmill.scaling.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningAggregate,
    row_position,
)
from promptmill.scaling.quantiles import (
    exact_quantiles,
    median_of_counts,
    running_medians,
    value_counts,
)
from promptmill.scaling.scratch import get_shared_dir
from promptmill.scaling.skew import HOT_KEY_ROWS_SETTING, HotGroups, salted_join
from tests.comparing import assert_same_rows

NUM_ROWS = 24_000


@pytest.fixture
def lopsided(spark, setting):
    """Return a skewed DataFrame in which every other row is a duplicate with key 0."""
    setting(HOT_KEY_ROWS_SETTING, 100)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "id * (id % 2) AS key", "0 AS value"
    )


def get_max_partition_fraction(df, partition_col):
    return (
        max(count for _, count in df.groupBy(partition_col).count().collect())
        / NUM_ROWS
    )


def test_only_large_groups_are_hot(lopsided):
    hot_groups = HotGroups.of(lopsided, ["key"])
    assert lopsided.where(hot_groups.pieces() > 1).distinct().collect() == [(0, 0)]
    assert HotGroups.of(lopsided.where("key > 0"), ["key"]).total_pieces == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(0, NUM_ROWS, 3).selectExpr("id AS key", "id + 1 AS found")
    salted_df = salted_join(lopsided, lookup_df, ["key"], how)
    assert Counter(salted_df.collect()) == Counter(
        lopsided.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_duplicates_across_partitions(spark, lopsided):
    joined_df = salted_join(
        lopsided, spark.range(NUM_ROWS).toDF("key").withColumn("x", F.lit(1)), ["key"]
    )
    assert get_max_partition_fraction(joined_df, F.spark_partition_id()) < 0.3


def test_ordered_groups_split_duplicates_across_chunks(lopsided):
    groups = OrderedGroups.of(lopsided, ["key"], ["value"])
    assert get_max_partition_fraction(groups.chunked, "_chunk") < 0.1
    numbered_rows = (
        groups.with_columns(n=row_position()).rows().where("key = 0").collect()
    )
    assert sorted(row.n for row in numbered_rows) == list(range(1, NUM_ROWS // 2 + 1))


@pytest.mark.parametrize("order", [sort_by_time, rank_by_time])
@pytest.mark.parametrize(
    "seconds", ["key * 100", "nullif(key, 0) * 100", "nullif(key, 0)"]
)
def test_sort_distributes_skewed_timestamp_across_partitions(lopsided, order, seconds):
    timestamp_expr = f"TIMESTAMP_NTZ '2024-03-10 00:00:00' + INTERVAL 1 SECOND * {seconds} AS timestamp"
    sorted_pdf = (
        order(lopsided.selectExpr(timestamp_expr), 8)
        .withColumn("part", F.spark_partition_id())
        .toPandas()
    )
    ranks = sorted_pdf.timestamp.rank(method="min", na_option="bottom")
    assert sorted_pdf.part.value_counts().max() < 0.3 * NUM_ROWS
    assert ranks.is_monotonic_increasing
    assert order is sort_by_time or (sorted_pdf.time_rank == ranks).all()


def test_window_functions_match_python_reference(spark, either_way):
    rng = random.Random(0)
    group_sizes = {"hot": 300, None: 200, "small": 3, "single": 1}
    groups = {
        key: [rng.choice([None, *range(9)]) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [
        (key, -n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, tick int, value int"
    )
    actual = (
        OrderedGroups.of(df, ["key"], [F.desc("tick")])
        .with_columns(n=row_position(), before=Lag("value"), after=Lead("value"))
        .with_columns(
            total=RunningAggregate(F.sum, F.zeroifnull("value")),
            last_zero=RunningAggregate(
                F.max, F.expr("if(value = 0, n, NULL)"), with_current_row=False
            ),
        )
    )
    expected = []
    for key, values in groups.items():
        padded, running_totals = [None, *values, None], accumulate(
            value or 0 for value in values
        )
        for n, total in enumerate(running_totals, 1):
            last_zero = max((m for m in range(1, n) if padded[m] == 0), default=None)
            lag_value, value, lead_value = padded[n - 1 : n + 2]
            expected.append(
                (key, 1 - n, value, n, lag_value, lead_value, total, last_zero)
            )
    assert_same_rows(actual.rows().collect(), expected)


def test_quantiles_match_numpy(spark, either_way):
    rng = np.random.default_rng(0)
    groups = {
        "fine": rng.normal(size=900),
        None: rng.integers(4, size=50),
        "1": [7],
        "2": [1, 2],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("fine", None), ("none", None)], "key string, x double"
    )
    probabilities = {"low": 0.0, "median": 0.5, "tail": 0.99, "high": 1.0}
    quantiles_df = exact_quantiles(
        value_counts(df, ["key"], F.col("x")), ["key"], probabilities
    )
    expected = [
        (key, *np.quantile(values, [*probabilities.values()]))
        for key, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


@pytest.mark.parametrize("count", [1, 2, 999, 1000, 1001, 5000])
def test_median_is_exact_at_low_and_high_cardinality(spark, count):
    counts_df = value_counts(spark.range(count), [], F.pow("id", 2))
    assert median_of_counts(counts_df) == np.median(np.arange(count) ** 2)


@pytest.mark.parametrize("decimals", [0, 6], ids=["few values", "many values"])
def test_running_medians_match_numpy(spark, decimals):
    rng = np.random.default_rng(0)
    rows_per_step = {2: 1, 3: 1, 4: 2, 5: 700, 7: 901, 8: 2000}
    steps = np.repeat([*rows_per_step], [*rows_per_step.values()])
    values = rng.normal(steps, 3).round(decimals)
    values[::3] = 6
    rows = list(zip(steps.tolist(), values.tolist(), strict=True))
    counts_df = value_counts(
        spark.createDataFrame(rows, "step int, x double"), ["step"], F.col("x")
    )
    expected = [(step, np.median(values[steps <= step])) for step in range(2, 10)]
    assert_same_rows(running_medians(counts_df, last_step=9).collect(), expected)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
