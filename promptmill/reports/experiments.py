"""Robustness checks for the A/B test: by slice, over time, by imputation and by assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag, holds, null_if_nan
from promptmill.functions.outcomes import has_version, in_experiment
from promptmill.operators.cleaning import (
    fill_ratings,
    filter_known_users,
    filter_timestamped,
)
from promptmill.operators.sessions import sum_by_timed_session
from promptmill.operators.versions import (
    ARMS,
    VERDICT_COLUMNS,
    add_verdict,
    arm_totals,
    impute_missing_ratings,
)
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.quantiles import (
    exact_quantiles,
    median_of_counts,
    running_medians,
    value_counts,
)
from promptmill.scaling.scratch import materialize

SLICE_DIMENSIONS = ("user_segment", "device_type", "prompt_type", "location")

# Chi-square critical value for one degree of freedom at p = 0.001.
SRM_CHI_SQUARE_THRESHOLD = 10.828


def verdict_by_slice(
    log_df: DataFrame,
    dimensions: Sequence[str] = SLICE_DIMENSIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare versions within each dimension value to find where the overall result reverses."""
    outcome_cols = ["prompt_version", "feedback_rating", "completion_status"]
    group_keys = ["dimension", "slice_value"]
    sliced_df = (
        fill_ratings(log_df)
        .filter(in_experiment(rules))
        .unpivot(outcome_cols, list(dimensions), *group_keys)
    )
    verdicts_df = add_verdict(arm_totals(sliced_df, group_keys, rules))
    return verdicts_df.select(*group_keys, "v1_prompts", "v2_prompts", *VERDICT_COLUMNS)


def verdict_by_day(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare versions cumulatively as of each day, imputing ratings with the running median."""
    dated_df = filter_timestamped(log_df).withColumn("date", F.to_date("timestamp"))
    daily_df = arm_totals(dated_df, ["date"], rules)
    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_window = Window.orderBy("date")
    cumulative_df = materialize(
        daily_df.select(
            "date",
            F.row_number().over(cumulative_window).alias("step"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in daily_df.columns
                if name != "date"
            ),
        )
    )
    date_index_df = F.broadcast(cumulative_df.select("date", "step"))
    rating_counts_df = value_counts(
        dated_df, ["date"], null_if_nan("feedback_rating")
    ).join(date_index_df, "date")
    with_medians_df = cumulative_df.join(
        running_medians(rating_counts_df, cumulative_df.count()), "step", "left"
    )
    imputed_df = impute_missing_ratings(
        with_medians_df, dict.fromkeys(ARMS, F.col("median"))
    )
    return add_verdict(imputed_df).select(
        "date", "v1_prompts", "v2_prompts", *VERDICT_COLUMNS
    )


def verdict_by_imputation_strategy(
    log_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare versions under four strategies for handling missing ratings.

    Missing ratings are imputed with the overall, per-version or per-user median, or ignored.
    A version or user with no ratings falls back to the overall median.
    """
    version_counts_df = materialize(
        value_counts(log_df, ["prompt_version"], null_if_nan("feedback_rating"))
    )
    overall_counts_df = version_counts_df.groupBy("value").agg(
        F.sum("count").alias("count")
    )
    overall_median = F.lit(median_of_counts(overall_counts_df)).cast("double")
    version_medians = {
        arm: F.coalesce(
            F.lit(median_of_counts(version_counts_df.filter(has_version(label)))),
            overall_median,
        )
        for arm, label in rules.arms.items()
    }
    user_counts_df = value_counts(
        filter_known_users(log_df), ["user_id"], null_if_nan("feedback_rating")
    )
    user_medians_df = exact_quantiles(user_counts_df, ["user_id"], {"median": 0.5})
    strategies = {
        "overall_median": dict.fromkeys(ARMS, overall_median),
        "version_median": version_medians,
        "user_median": dict.fromkeys(ARMS, F.coalesce("median", overall_median)),
        "ignore_missing": dict.fromkeys(ARMS, F.lit(None).cast("double")),
    }
    strategy_structs = [
        F.struct(
            F.lit(name).alias("policy"),
            *(fill_values[arm].alias(f"{arm}_fill") for arm in ARMS),
        )
        for name, fill_values in strategies.items()
    ]
    user_totals_df = arm_totals(log_df.filter(in_experiment(rules)), ["user_id"], rules)
    with_medians_df = user_totals_df.join(user_medians_df, "user_id", "left")
    per_strategy_df = with_medians_df.select("*", F.inline(F.array(*strategy_structs)))
    totals_df = (
        impute_missing_ratings(
            per_strategy_df, {arm: F.col(f"{arm}_fill") for arm in ARMS}
        )
        .groupBy("policy")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in user_totals_df.columns
                if name != "user_id"
            )
        )
    )
    all_strategies_df = log_df.sparkSession.tvf.explode(F.lit(list(strategies))).toDF(
        "policy"
    )
    verdicts_df = add_verdict(all_strategies_df.join(totals_df, "policy", "left"))
    return verdicts_df.select("policy", *VERDICT_COLUMNS)


def assignment_health(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row check for sample ratio mismatch (SRM) and users exposed to both arms."""
    arm_flags = {arm: flag(has_version(label)) for arm, label in rules.arms.items()}
    in_v1 = F.col("v1") > 0
    in_v2 = F.col("v2") > 0
    has_user_id = F.isnotnull("user_id")
    sessions_df = sum_by_timed_session(log_df, arm_flags, rules.session_gap_minutes)
    counts_df = (
        log_df.groupBy("user_id")
        .agg(
            F.count("*").alias("prompts"),
            *(F.sum(v).alias(arm) for arm, v in arm_flags.items()),
        )
        .agg(
            F.zeroifnull(F.sum("v1")).alias("v1_prompts"),
            F.zeroifnull(F.sum("v2")).alias("v2_prompts"),
            F.zeroifnull(F.sum(F.expr("prompts - v1 - v2"))).alias("other_prompts"),
            F.count_if(has_user_id & in_v1 & ~in_v2).alias("v1_only_users"),
            F.count_if(has_user_id & in_v2 & ~in_v1).alias("v2_only_users"),
            F.count_if(has_user_id & in_v1 & in_v2).alias("both_arm_users"),
        )
    )
    v1_only = F.col("v1_only_users")
    v2_only = F.col("v2_only_users")
    chi_square = F.try_divide(F.pow(v1_only - v2_only, 2), v1_only + v2_only)
    return counts_df.withColumns(
        {
            "mixed_sessions": sessions_df.agg(F.count_if(in_v1 & in_v2)).scalar(),
            "chi_square": chi_square,
            "is_unbalanced": holds(chi_square > SRM_CHI_SQUARE_THRESHOLD),
        }
    )
