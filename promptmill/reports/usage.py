"""Usage and reliability reports over time. Prompts without a timestamp are excluded.

Window functions here run over daily, monthly or hour-of-week aggregates, never over raw prompts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.clock import month_start
from promptmill.functions.numeric import holds, null_if_nan, share
from promptmill.functions.outcomes import is_high_rating, is_success, success_rate
from promptmill.operators.cleaning import filter_timestamped
from promptmill.operators.features import add_engagement, week_hour_labels
from promptmill.rules import DEFAULT_RULES, Rules


def daily_trend(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily volume, users, success, rating, response time, engagement and premium share."""
    return (
        filter_timestamped(add_engagement(log, rules))
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("prompts"),
            F.count_distinct("user_id").alias("active_users"),
            success_rate(rules).alias("success_rate"),
            F.avg("feedback_rating").alias("avg_rating"),
            share(is_high_rating(rules)).alias("high_rating_share"),
            F.avg(null_if_nan("response_time")).alias("avg_response_time"),
            F.avg("engagement_score").alias("avg_engagement"),
            share(F.col("is_premium_user")).alias("premium_share"),
        )
    )


def weekly_heatmap(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate usage for all 168 hours of the week, including hours with no activity."""
    keys = ["day_of_week", "hour"]
    hourly_usage = (
        filter_timestamped(log)
        .groupBy(
            F.weekday("timestamp").alias("day_of_week"),
            F.hour("timestamp").alias("hour"),
        )
        .agg(
            F.count("*").alias("prompts"),
            F.count_distinct("user_id").alias("active_users"),
            success_rate(rules).alias("success_rate"),
        )
    )
    hour_grid = log.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS day_of_week", "int(id % 24) AS hour"
    )
    labels = week_hour_labels(F.col("day_of_week"), F.col("hour"), rules)
    total_prompts = F.sum("prompts").over(Window.partitionBy())
    return (
        hour_grid.join(hourly_usage, keys, "left")
        .fillna(0, ["prompts", "active_users"])
        .withColumns({**labels, "prompt_share": F.try_divide("prompts", total_prompts)})
        .select(
            *keys, *labels, "prompts", "active_users", "prompt_share", "success_rate"
        )
    )


def failure_spikes(
    log: DataFrame,
    baseline_days: int = 14,
    z_threshold: float = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Z-score each day's failure rate against the pooled rate of the preceding calendar days."""
    daily_counts = (
        filter_timestamped(log)
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("prompts"),
            F.count_if(~is_success(rules)).alias("failures"),
        )
    )
    baseline_window = Window.orderBy(F.unix_date("date")).rangeBetween(
        -baseline_days, -1
    )
    pooled_rate = F.sum("failures").over(baseline_window) / F.sum("prompts").over(
        baseline_window
    )
    rates = daily_counts.select(
        "date",
        "prompts",
        F.try_divide("failures", "prompts").alias("failure_rate"),
        pooled_rate.alias("baseline_rate"),
    )
    baseline = F.col("baseline_rate")
    standard_error = F.sqrt(baseline * (1 - baseline) / F.col("prompts"))
    z_score = F.try_divide(F.col("failure_rate") - baseline, standard_error)
    return rates.withColumns(
        {"z_score": z_score, "is_anomaly": holds(z_score > z_threshold)}
    )


def monthly_success_shifts(
    log: DataFrame, dimension: str = "prompt_type", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose the month-over-month change in success rate into mix and rate effects.

    Returns one row per ``dimension`` value and month, where both that month and the previous one
    have prompts. ``mix_effect`` comes from the value's change in share, and ``rate_effect`` from
    its change in success rate. A month's effects sum exactly to the change in the overall rate.
    """
    monthly_stats = (
        filter_timestamped(log)
        .groupBy(month_start("timestamp").alias("month"), dimension)
        .agg(F.count("*").alias("prompts"), success_rate(rules).alias("rate"))
        .withColumn(
            "share",
            F.col("prompts") / F.sum("prompts").over(Window.partitionBy("month")),
        )
    )
    periods = F.stack(
        F.lit(2), "month", F.lit("now"), F.add_months("month", 1), F.lit("previous")
    )
    month_pairs = (
        monthly_stats.select("*", periods.alias("month_start", "role"))
        .groupBy("month_start", dimension)
        .pivot("role", ["previous", "now"])
        .agg(F.max("share").alias("share"), F.max("rate").alias("rate"))
        .fillna(0, ["previous_share", "now_share"])
    )
    window = Window.partitionBy("month_start")
    has_both = (
        F.least(F.max("previous_share").over(window), F.max("now_share").over(window))
        > 0
    )
    return (
        month_pairs.withColumn("has_both", has_both)
        .filter("has_both")
        .select(
            "month_start",
            dimension,
            "previous_share",
            F.col("now_share").alias("prompt_share"),
            F.col("previous_rate").alias("previous_success_rate"),
            F.col("now_rate").alias("success_rate"),
            F.expr(
                "(now_share - previous_share)"
                " * coalesce((now_rate + previous_rate) / 2, now_rate, previous_rate) AS mix_effect"
            ),
            F.expr(
                "zeroifnull(now_rate - previous_rate)"
                " * (now_share + previous_share) / 2 AS rate_effect"
            ),
        )
    )
