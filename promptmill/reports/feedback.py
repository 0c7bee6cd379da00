"""Reports on ratings, failures and response times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions import outcomes
from promptmill.functions.numeric import flag, null_if_nan, share
from promptmill.operators.cleaning import fill_ratings, fill_texts
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.quantiles import exact_quantiles, value_counts

RESPONSE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _impute_and_flag_ratings(log_df: DataFrame) -> DataFrame:
    return fill_ratings(
        log_df.withColumn("was_rated", null_if_nan("feedback_rating").isNotNull())
    )


def ratings_by_version(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each version's rating distribution, including the imputed count for each rating."""
    histogram_df = (
        _impute_and_flag_ratings(log_df)
        .groupBy("prompt_version", "feedback_rating")
        .agg(
            F.count("*").alias("prompts"),
            F.count_if(~F.col("was_rated")).alias("filled_prompts"),
            outcomes.success_rate(rules).alias("success_rate"),
        )
    )
    version_totals_df = log_df.groupBy(F.col("prompt_version").alias("version")).count()
    return histogram_df.join(
        version_totals_df, F.equal_null("prompt_version", "version")
    ).select(
        "prompt_version",
        "feedback_rating",
        "prompts",
        "filled_prompts",
        F.try_divide("prompts", "count").alias("share_of_version"),
        "success_rate",
    )


def ratings_by_experience(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate ratings by response speed, sentiment and success."""
    return (
        _impute_and_flag_ratings(log_df)
        .groupBy(
            outcomes.speed_band(rules).alias("speed_band"),
            outcomes.sentiment_category(rules).alias("sentiment_category"),
            flag(outcomes.is_success(rules)).alias("is_successful"),
        )
        .agg(
            F.count("*").alias("prompts"),
            F.count_if("was_rated").alias("rated_prompts"),
            F.avg("feedback_rating").alias("avg_rating"),
            share(outcomes.is_high_rating(rules)).alias("high_rating_share"),
            share(outcomes.is_low_rating(rules)).alias("low_rating_share"),
        )
    )


def failures_by_error(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count failures and affected users by status and error, with first and last seen times."""
    failures_df = fill_texts(log_df, rules).filter(~outcomes.is_success(rules))
    total_failures = failures_df.agg(F.count("*")).scalar()
    group_keys = ["completion_status", "error_description"]
    return (
        failures_df.groupBy(*group_keys)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("user_id").alias("affected_users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("share_of_failures", F.col("failures") / total_failures)
        .select(
            *group_keys,
            "failures",
            "affected_users",
            "share_of_failures",
            "first_seen",
            "last_seen"
        )
    )


def response_percentiles(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact response time percentiles and fast and slow shares per version and device."""
    group_keys = ["prompt_version", "device_type"]
    response_time = F.col("value")
    response_count = F.sum("count")
    speed_conditions = {
        "fast_share": response_time <= rules.fast_seconds_up_to,
        "slow_share": response_time > rules.slow_seconds_above,
    }
    share_aggs = [
        (F.sum(flag(condition) * F.col("count")) / response_count).alias(name)
        for name, condition in speed_conditions.items()
    ]
    counts_df = value_counts(log_df, group_keys, null_if_nan("response_time"))
    return exact_quantiles(
        counts_df,
        group_keys,
        RESPONSE_PERCENTILES,
        also=[response_count.alias("responses"), *share_aggs],
    ).select(*group_keys, "responses", *RESPONSE_PERCENTILES, *speed_conditions)
