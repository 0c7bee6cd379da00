"""Time-to-conversion analysis for premium upgrades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.operators.cleaning import filter_sessionizable


def conversion_curve(log_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier cumulative conversion by first version and days since the first prompt.

    Users who never upgrade are at risk until their last prompt, then right-censored.
    Users who are already premium at their first prompt are excluded.
    """
    first_prompt = F.min(
        F.struct("timestamp", F.isnull("prompt_version"), "prompt_version")
    )
    users_df = (
        filter_sessionizable(log_df)
        .groupBy("user_id")
        .agg(
            first_prompt.alias("start"),
            F.min(F.when(F.col("is_premium_user"), F.col("timestamp"))).alias(
                "upgraded"
            ),
            F.max("timestamp").alias("last_seen"),
        )
        .filter("upgraded IS NULL OR upgraded > start.timestamp")
    )
    duration_days = F.datediff(F.coalesce("upgraded", "last_seen"), "start.timestamp")
    event_counts_df = users_df.groupBy(
        F.col("start.prompt_version").alias("first_version"),
        duration_days.alias("days_since_start"),
    ).agg(F.count("*").alias("users"), F.count("upgraded").alias("converted"))
    # Each version has at most one row per day, so the window partitions stay small.
    version_window = Window.partitionBy("first_version")
    at_risk = F.sum("users").over(version_window.orderBy(F.desc("days_since_start")))
    survival = F.product(1 - F.col("converted") / F.col("at_risk"))
    return event_counts_df.withColumn("at_risk", at_risk).select(
        "first_version",
        "days_since_start",
        "at_risk",
        "converted",
        (F.col("users") - F.col("converted")).alias("censored"),
        (1 - survival.over(version_window.orderBy("days_since_start"))).alias(
            "cumulative_conversion"
        ),
    )
