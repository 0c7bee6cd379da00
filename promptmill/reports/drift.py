"""Feature drift between the incoming feed and the stored log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators import cleaning, features
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize
from promptmill.schema import LOG_COLUMNS

CATEGORICAL_COLUMNS = (
    "prompt_type",
    "user_segment",
    "device_type",
    "location",
    "prompt_version",
    "completion_status",
    "time_period",
    "sentiment_category",
)
FLAG_COLUMNS = (
    *DEFAULT_RULES.intents,
    "is_high_rating",
    "is_fast_response",
    "is_premium",
)

_PSEUDO_COUNT = 0.5


def feature_drift(
    log_df: DataFrame, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the distributions of the dashboard's categorical and flag columns in log and feed.

    ``feature_drift`` is the population stability index (PSI), and ``value_drift`` is one value's
    contribution to it. Counts are smoothed by adding 0.5, so drift stays finite for values found in
    only one input. Missing ratings in both inputs are imputed with the log's median. The result is
    empty if either input is empty.
    """
    tagged_dfs = [
        df.select(*LOG_COLUMNS, F.lit(in_log).alias("in_log"))
        for df, in_log in ((log_df, True), (feed_df, False))
    ]
    prompts_df = (
        cleaning.nan_to_null(DataFrame.union(*tagged_dfs))
        .transform(cleaning.fill_ratings_with, cleaning.median_rating(log_df))
        .transform(cleaning.add_clean_text)
        .transform(features.add_time_features, rules)
        .transform(features.add_text_features, rules)
        .transform(features.add_business_metrics, rules)
    )
    counts_df = materialize(
        prompts_df.select(
            "in_log",
            *CATEGORICAL_COLUMNS,
            *(F.col(n).cast("int").cast("string") for n in FLAG_COLUMNS),
        )
        .toDF("in_log", *CATEGORICAL_COLUMNS, *FLAG_COLUMNS)
        .unpivot("in_log", None, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.expr("count_if(in_log) AS log_rows"),
            F.expr("count_if(NOT in_log) AS feed_rows"),
        )
    )
    # One row per feature, so this is small enough to broadcast.
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("log_rows").alias("log_total"),
        F.sum("feed_rows").alias("feed_total"),
        (F.count("*") * _PSEUDO_COUNT).alias("added"),
    )
    log_share, feed_share = (
        (F.col(f"{source}_rows") + _PSEUDO_COUNT)
        / (F.col(f"{source}_total") + F.col("added"))
        for source in ("log", "feed")
    )
    value_drift_df = counts_df.join(
        F.broadcast(totals_df.filter("log_total > 0 AND feed_total > 0")), "feature"
    )
    value_drift_df = value_drift_df.select(
        *counts_df.columns,
        log_share.alias("log_share"),
        feed_share.alias("feed_share"),
        ((feed_share - log_share) * F.log(feed_share / log_share)).alias("value_drift"),
    )
    psi_df = value_drift_df.groupBy("feature").agg(
        F.sum("value_drift").alias("feature_drift")
    )
    return value_drift_df.join(F.broadcast(psi_df), "feature")
