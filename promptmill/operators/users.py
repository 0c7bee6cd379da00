"""User profiles and user types. Users are identified by exact match on a non-null ``user_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.labels import POWER_USER, REGULAR_USER, user_type
from promptmill.functions.numeric import (
    flag,
    to_hundredths,
    mean_of_hundredths,
    round_scaled,
)
from promptmill.functions.outcomes import success_rate
from promptmill.operators.cleaning import filter_known_users
from promptmill.operators.features import add_engagement
from promptmill.operators.sessions import sum_by_timed_session
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.skew import salted_join


def earliest_non_null(column: str) -> Column:
    """Aggregate to a column's first non-null value, ordered by timestamp, prompt ID, then value."""
    sort_keys = (F.isnull("timestamp"), "timestamp", F.isnull("prompt_id"), "prompt_id")
    return F.min(F.when(F.isnotnull(column), F.struct(*sort_keys, column)))[column]


def prompt_counts(log: DataFrame) -> DataFrame:
    """Count each user's rows with a non-null prompt ID as ``user_prompt_count``."""
    return (
        filter_known_users(log)
        .groupBy("user_id")
        .agg(F.count("prompt_id").alias("user_prompt_count"))
    )


def attach_prompt_counts(log: DataFrame) -> DataFrame:
    """Add the user's ``user_prompt_count`` to every prompt; it is null for anonymous prompts."""
    return salted_join(log.drop("user_prompt_count"), prompt_counts(log), ["user_id"])


def add_user_types(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the user type and its two indicator columns from ``user_prompt_count``."""
    user_type_col = user_type(F.col("user_prompt_count"), rules)
    return log.withColumns(
        {
            "user_type": user_type_col,
            "is_power_user": flag(user_type_col == POWER_USER),
            "is_regular_user": flag(user_type_col == REGULAR_USER),
        }
    )


def user_session_totals(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each user's number of ``sessions`` and row-weighted ``avg_prompts_in_session``."""
    measures = {"rows": F.lit(1), "prompts": flag(F.isnotnull("prompt_id"))}
    sessions = sum_by_timed_session(log, measures, rules.session_gap_minutes)
    # Null-timestamp sessions need no session number here, so they skip the sort.
    untimed_df = (
        filter_known_users(log).filter(F.isnull("timestamp")).withColumns(measures)
    )
    return (
        sessions.select("user_id", *measures)
        .unionByName(untimed_df.select("user_id", *measures))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.expr("sum(double(rows) * prompts) / sum(rows)").alias(
                "avg_prompts_in_session"
            ),
        )
    )


def user_profiles(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per user: prompt count, mean metrics, first segment and premium flag, and type.

    ``log`` does not need to be cleaned first. Means are rounded to three decimals, and missing
    ratings are imputed with the median.
    """
    engagement = to_hundredths(F.col("engagement_score"))
    user_metrics = (
        filter_known_users(add_engagement(log, rules))
        .groupBy("user_id")
        .agg(
            F.count("prompt_id").alias("prompt_count"),
            round_scaled(success_rate(rules), 3).alias("success_rate"),
            round_scaled(F.avg("feedback_rating"), 3).alias("avg_rating"),
            mean_of_hundredths(F.sum(engagement), F.count(engagement)).alias(
                "avg_engagement"
            ),
            earliest_non_null("user_segment").alias("user_segment"),
            earliest_non_null("is_premium_user").alias("is_premium_user"),
        )
    )
    return user_metrics.join(user_session_totals(log, rules), "user_id").select(
        "user_id",
        "prompt_count",
        "success_rate",
        "avg_rating",
        "avg_engagement",
        round_scaled(F.col("avg_prompts_in_session"), 3).alias(
            "avg_prompts_in_session"
        ),
        "user_segment",
        "is_premium_user",
        user_type(F.col("prompt_count"), rules).alias("user_type"),
    )
