"""Linear and rank correlations among the per-prompt metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag, null_if_nan
from promptmill.functions.outcomes import is_success
from promptmill.operators.features import add_word_count
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import OrderedGroups, RunningAggregate
from promptmill.scaling.scratch import materialize, materialize_as_parquet
from promptmill.scaling.skew import salted_join

METRICS = (
    "feedback_rating",
    "is_successful",
    "response_time",
    "sentiment_score",
    "word_count",
)


def pairwise_correlations(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of metrics.

    Each pair uses only prompts where both values are non-null, so ratings are not imputed. Ranks
    are computed per distinct value and joined back, which avoids sorting the prompts.
    """
    features_df = add_word_count(log_df).withColumn(
        "is_successful", flag(is_success(rules))
    )
    metrics_df = materialize(
        features_df.select(
            *(null_if_nan(F.col(name).cast("double")).alias(name) for name in METRICS)
        )
    )
    # Partition by metric so that each lookup table's size is known and only high-cardinality
    # metrics require a shuffle.
    ranks_df = materialize_as_parquet(
        _mean_ranks(metrics_df), "ranks", partition_by=["metric"]
    )
    ranked_df = metrics_df
    for name in METRICS:
        lookup_df = ranks_df.filter(F.col("metric") == name).select(
            F.col("value").alias(name), F.struct(*METRICS).alias(f"{name}_rank")
        )
        ranked_df = salted_join(ranked_df, lookup_df, [name], sized_by=metrics_df)

    pairs = list(combinations(METRICS, 2))
    stack_args = ", ".join(
        f"{i}, {a}, {b}, {a}_rank.{b}, {b}_rank.{a}" for i, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        ranked_df.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, a, b, rank_a, rank_b)"
        )
        .dropna(subset=["a", "b"])
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            _correlation("a", "b").alias("pearson"),
            _correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    pair_rows_sql = ", ".join(f"({i}, '{a}', '{b}')" for i, (a, b) in enumerate(pairs))
    all_pairs_df = log_df.sparkSession.sql(
        f"VALUES {pair_rows_sql} AS pairs(pair, metric_a, metric_b)"
    )
    return (
        all_pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["pair_count"])
        .drop("pair")
    )


def _mean_ranks(metrics_df: DataFrame) -> DataFrame:
    """Compute the mean rank of each ``metric`` and ``value``, with one column per paired metric.

    Each column ranks the value among the prompts where that paired metric is non-null.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in METRICS)
    counts_df = materialize(
        metrics_df.selectExpr(
            f"stack({len(METRICS)}, {stack_args}) AS (metric, value)", *METRICS
        )
        .filter(F.isnotnull("value"))
        .groupBy("metric", "value")
        .agg(*(F.count(name).alias(name) for name in METRICS))
    )
    return (
        OrderedGroups.of(counts_df, ["metric"], ["value"])
        .with_columns(
            **{f"{name}_so_far": RunningAggregate(F.sum, name) for name in METRICS}
        )
        .rows()
        .selectExpr(
            "metric", "value", *(f"{n}_so_far - ({n} - 1) / 2 AS {n}" for n in METRICS)
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Return a ``corr``-like aggregate that yields null, not an error, if a column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
