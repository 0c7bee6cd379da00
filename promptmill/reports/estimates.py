"""Approximate metrics from bounded-size sketches, for dashboards that refresh often."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.clock import month_start, week_start
from promptmill.functions.numeric import null_if_nan
from promptmill.operators.cleaning import (
    add_clean_text,
    filter_timestamped,
    filter_sessionizable,
)

# 2 ** 14 registers: a sketch takes about 16 kB and has a standard error of 0.8%.
USER_SKETCH_PRECISION = 14

ESTIMATED_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_user_sketches(log_df: DataFrame) -> DataFrame:
    """Return the ``prompts`` count and a HyperLogLog sketch of ``users`` for each ``date``."""
    # Hash the IDs first, because the sketch would ignore an empty-string user ID.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_PRECISION)
    return (
        filter_sessionizable(log_df)
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count("*").alias("prompts"), sketch.alias("users"))
    )


def users_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall from :func:`daily_user_sketches`."""
    periods = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
        "total": F.lit(None).cast("date"),
    }
    return (
        sketches_df.withColumns(periods)
        .unpivot(sketches_df.columns, list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("date")).alias("period_start"),
            F.sum("prompts").alias("prompts"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .drop("period")
    )


def weekly_response_estimates(
    log_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate response time percentiles per week and version, within ``rank_error`` in rank."""
    response_time = null_if_nan("response_time")
    accuracy = math.ceil(1 / rank_error)
    percentiles = F.percentile_approx(
        response_time, list(ESTIMATED_PERCENTILES.values()), accuracy
    )
    return (
        filter_timestamped(log_df)
        .filter(response_time.isNotNull())
        .groupBy(week_start("timestamp").alias("week_start"), "prompt_version")
        .agg(
            F.count("*").alias("responses"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(ESTIMATED_PERCENTILES)
            ),
        )
    )


def heavy_hitters(log_df: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the users and prompt texts that each account for at least ``min_share`` of the log.

    A Misra-Gries summary of the hashes yields a bounded candidate set with no false negatives. A
    second scan counts only the candidates, so the long tail of users and texts is never shuffled.
    """
    items_df = add_clean_text(log_df).select(
        F.col("user_id").cast("string").alias("user"),
        F.col("prompt_text_clean").alias("prompt"),
    )
    hashes_df = items_df.select(
        *(F.xxhash64(name).alias(name) for name in items_df.columns)
    )
    user_hashes, prompt_hashes = hashes_df.freqItems(
        items_df.columns, min_share / 2
    ).first()
    candidates_sql = (
        ", ".join(f"{candidate}L" for candidate in [*user_hashes, *prompt_hashes])
        or "NULL"
    )
    return (
        items_df.selectExpr(
            "stack(2, 'user', user, 'prompt', nullif(prompt, '')) AS (kind, item)"
        )
        .filter(f"item IS NOT NULL AND xxhash64(item) IN ({candidates_sql})")
        .groupBy("kind", "item")
        .agg(F.count("*").alias("approx_prompts"))
        .filter(
            F.col("approx_prompts") >= log_df.agg(F.count("*")).scalar() * min_share
        )
    )
