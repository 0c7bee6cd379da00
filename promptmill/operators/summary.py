"""Single-row KPI summary of a dashboard table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIMENSIONS = ("user_id", "hour", "day_name")

# Constant across rows, so grouping by it is free, whereas a string aggregate would force a sort.
_VERDICT_COLUMN = "ab_test_result"

# Maps each per-prompt mean metric to its source column in the dashboard table.
_MEAN_METRICS = {
    "success_rate": "is_successful",
    "avg_rating": "feedback_rating",
    "high_rating_share": "is_high_rating",
    "power_user_share": "is_power_user",
    "premium_share": "is_premium",
}
_SUM_COLUMNS = ("is_version_v1", "is_version_v2", "is_weekend", *_MEAN_METRICS.values())

SUMMARY_INPUTS = (*_DIMENSIONS, *_SUM_COLUMNS, "date", _VERDICT_COLUMN)


def summarize(dashboard: DataFrame) -> DataFrame:
    """Compute table size, date range, arm sizes, winner, performance, user mix and usage peaks.

    Shares are fractions of prompts, not of users. Ties resolve to the earliest hour and the
    alphabetically first day. A single pass aggregates the table by user, by hour and by weekday
    using grouping sets; the KPIs are derived from those totals.
    """
    totals = (
        dashboard.withColumn("is_weekend", F.col("is_weekend").cast("int"))
        .groupingSets(
            [[name, _VERDICT_COLUMN] for name in _DIMENSIONS],
            *_DIMENSIONS,
            _VERDICT_COLUMN,
        )
        .agg(
            (F.grouping("hour") == 0).alias("by_hour"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.count("*").alias("prompts"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    total_prompts = _grand_total("prompts")
    return totals.agg(
        F.zeroifnull(total_prompts).alias("total_records"),
        F.lit(len(dashboard.columns)).alias("column_count"),
        F.count("user_id").alias("unique_users"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.zeroifnull(_grand_total("is_version_v1")).alias("v1_prompts"),
        F.zeroifnull(_grand_total("is_version_v2")).alias("v2_prompts"),
        F.max(_VERDICT_COLUMN).alias("winner"),
        *(
            (_grand_total(source) / total_prompts).alias(name)
            for name, source in _MEAN_METRICS.items()
        ),
        _most_frequent("hour").alias("peak_hour"),
        _most_frequent("day_name").alias("busiest_day"),
        (_grand_total("is_weekend") / total_prompts).alias("weekend_share"),
    )


def _grand_total(column: str) -> Column:
    return F.sum(F.when(F.col("by_hour"), F.col(column)))


def _most_frequent(column: str) -> Column:
    return F.min(F.when(F.isnotnull(column), F.struct(F.negative("prompts"), column)))[
        column
    ]
