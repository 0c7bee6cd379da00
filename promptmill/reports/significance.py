"""Statistical significance tests for differences between versions.

Prompts from the same user are not independent, so every method treats the user as the sampling
unit and excludes anonymous prompts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag, holds, null_if_nan
from promptmill.functions.outcomes import has_version, in_experiment, is_success
from promptmill.operators.cleaning import fill_ratings, filter_known_users
from promptmill.operators.features import add_engagement
from promptmill.operators.versions import ARMS
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize

TESTED_METRICS = (
    "feedback_rating",
    "response_time",
    "is_successful",
    "engagement_score",
)
RESAMPLED_METRICS = ("feedback_rating", "is_successful")

# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.96

_TOTAL_COLUMNS = tuple(
    f"{arm}_{suffix}" for arm in ARMS for suffix in ("prompts", "total")
)
_USERS_PER_BLOCK = 64


def user_metric_totals(
    log: DataFrame, metrics: Sequence[str], rules: Rules
) -> DataFrame:
    """Return the count and sum of values in each arm, per user and ``metric``."""
    prompts = (
        filter_known_users(log)
        .where(in_experiment(rules))
        .withColumn("is_successful", flag(is_success(rules)).cast("double"))
    )
    metric_structs = []
    for metric in metrics:
        fields = [F.lit(metric).alias("metric")]
        for arm, label in rules.arms.items():
            value = F.when(has_version(label), null_if_nan(metric))
            fields += [
                F.count(value).alias(f"{arm}_prompts"),
                F.sum(value).alias(f"{arm}_total"),
            ]
        metric_structs.append(F.struct(*fields))
    per_user = prompts.groupBy("user_id").agg(F.array(*metric_structs).alias("metrics"))
    return per_user.select("user_id", F.inline("metrics")).fillna(
        0, list(_TOTAL_COLUMNS)
    )


def _ensure_all_metrics(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    all_metrics = results.sparkSession.tvf.explode(F.lit(list(metrics))).toDF("metric")
    return all_metrics.join(results, "metric", "left")


def clustered_differences(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each metric's difference between arms, with a 95% CI clustered by user."""
    user_totals = materialize(
        user_metric_totals(add_engagement(log, rules), TESTED_METRICS, rules)
    )
    # One row per metric, so small enough to broadcast.
    arm_stats = user_totals.groupBy("metric").agg(
        *(F.sum(f"{arm}_prompts").alias(f"{arm}_size") for arm in ARMS),
        *(_arm_mean(arm).alias(f"{arm}_mean") for arm in ARMS),
    )
    v1_residual, v2_residual = (
        F.expr(f"try_divide({arm}_total - {arm}_mean * {arm}_prompts, {arm}_size)")
        for arm in ARMS
    )
    metric_stats = (
        user_totals.join(F.broadcast(arm_stats), "metric")
        .groupBy(*arm_stats.columns)
        .agg(F.sqrt(F.sum(F.pow(v2_residual - v1_residual, 2))).alias("std_error"))
    )
    differences = _ensure_all_metrics(metric_stats, TESTED_METRICS).select(
        "metric",
        *(F.zeroifnull(f"{arm}_size").alias(f"{arm}_prompts") for arm in ARMS),
        "v1_mean",
        "v2_mean",
        (F.col("v2_mean") - F.col("v1_mean")).alias("difference"),
        "std_error",
    )
    return _add_confidence_interval(differences)


def within_user_differences(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each metric's paired difference between arms for users who saw both.

    Each user contributes one equally weighted difference of means, so neither assignment bias nor
    a single high-volume account can drive the result.
    """
    user_totals = user_metric_totals(add_engagement(log, rules), TESTED_METRICS, rules)
    v1_mean, v2_mean = (F.try_divide(f"{arm}_total", f"{arm}_prompts") for arm in ARMS)
    user_diff = v2_mean - v1_mean
    paired = user_totals.groupBy("metric").agg(
        F.count(user_diff).alias("users"),
        F.avg(user_diff).alias("difference"),
        F.try_divide(F.stddev_samp(user_diff), F.sqrt(F.count(user_diff))).alias(
            "std_error"
        ),
    )
    return _add_confidence_interval(
        _ensure_all_metrics(paired, TESTED_METRICS).fillna(0, "users")
    )


def _add_confidence_interval(differences: DataFrame) -> DataFrame:
    difference = F.col("difference")
    margin = F.col("std_error") * Z_95
    return differences.withColumns(
        {
            "ci_low": difference - margin,
            "ci_high": difference + margin,
            "is_significant": holds(F.abs(difference) > margin),
        }
    )


def bootstrap_lifts(
    log: DataFrame, resamples: int = 1_000, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute rating and success lifts, with 95% CIs from a user-level Poisson bootstrap.

    A user's weight in a resample is derived from a hash of the (user, resample) pair, so tasks
    need no coordination, task retries are deterministic, and only partial sums are shuffled.
    """
    user_totals = materialize(
        user_metric_totals(fill_ratings(log), RESAMPLED_METRICS, rules)
    )
    observed = user_totals.groupBy("metric").agg(
        F.count("*").alias("users"), _lift().alias("lift_pct")
    )
    # Each percentile aggregates only one lift value per resample.
    ci_low = F.percentile("lift", 0.025)
    ci_high = F.percentile("lift", 0.975)
    intervals = (
        _resampled_totals(user_totals, resamples, seed)
        .groupBy("metric", "resample")
        .agg(_lift().alias("lift"))
        .groupBy("metric")
        .agg(ci_low.alias("ci_low"), ci_high.alias("ci_high"))
    )
    bounds = {
        name: F.when(F.isnotnull("lift_pct"), F.col(name))
        for name in ("ci_low", "ci_high")
    }
    lifts = observed.join(intervals, "metric").withColumns(bounds)
    return _ensure_all_metrics(lifts, RESAMPLED_METRICS).fillna(0, "users")


def _resampled_totals(user_totals: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return each partition's weighted partial sums by ``metric`` and ``resample``."""
    # The Poisson(1) CDF, scaled to the range of a 32-bit hash.
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(11))
    thresholds = [np.uint32(probability * 2**32) for probability in poisson_cdf]
    offsets = np.random.default_rng(seed).integers(
        2**64, size=resamples, dtype=np.uint64
    )
    total_cols = _TOTAL_COLUMNS
    block_size = _USERS_PER_BLOCK

    def draw_weights(hashes: np.ndarray) -> np.ndarray:
        # Apply the SplitMix64 mixing function to each (user, resample) pair.
        mixed = hashes.view(np.uint64)[:, None] + offsets
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
        uniform = (mixed >> 32).astype(np.uint32)
        return sum((uniform >= threshold).view(np.uint8) for threshold in thresholds)

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(float)
        for batch in batches:
            for metric, group in batch.groupby("metric"):
                hashes = group["lot"].to_numpy()
                totals = group[[*total_cols]].to_numpy(float)
                for start in range(0, len(group), block_size):
                    block = slice(start, start + block_size)
                    sums[metric] += (
                        draw_weights(hashes[block]).T.astype(float) @ totals[block]
                    )
        for metric, totals in sums.items():
            totals_pdf = pd.DataFrame(totals, columns=total_cols)
            yield totals_pdf.assign(metric=metric, resample=totals_pdf.index)

    schema = ", ".join(
        [*(f"{name} double" for name in total_cols), "metric string", "resample int"]
    )
    hashed_users = user_totals.select(
        F.xxhash64("user_id").alias("lot"), "metric", *total_cols
    )
    return hashed_users.mapInPandas(resample_partition, schema)


def _arm_mean(arm: str) -> Column:
    return F.try_divide(F.sum(f"{arm}_total"), F.sum(f"{arm}_prompts"))


def _lift() -> Column:
    control, treatment = map(_arm_mean, ARMS)
    return F.try_divide(treatment - control, control) * 100
