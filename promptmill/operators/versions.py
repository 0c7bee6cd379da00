"""A/B comparison of two prompt versions: the control arm ``v1`` and the treatment arm ``v2``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.labels import winner
from promptmill.functions.numeric import (
    to_hundredths,
    lift_pct,
    mean_of_hundredths,
    null_if_nan,
    round_scaled,
)
from promptmill.functions.outcomes import (
    has_version,
    in_experiment,
    is_success,
    success_rate,
)
from promptmill.rules import DEFAULT_RULES, Rules

ARMS = ("v1", "v2")
VERDICT_COLUMNS = (
    "ab_test_result",
    "v1_avg_rating",
    "v2_avg_rating",
    "rating_improvement_pct",
    "v1_success_rate",
    "v2_success_rate",
    "success_improvement_pct",
)


def version_means(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each arm's mean rating, success, response time and ``engagement_score``, to 3 decimals."""
    engagement = to_hundredths(F.col("engagement_score"))
    return (
        log.filter(in_experiment(rules))
        .groupBy("prompt_version")
        .agg(
            F.count("*").alias("prompts"),
            round_scaled(F.avg("feedback_rating"), 3).alias("avg_rating"),
            round_scaled(success_rate(rules), 3).alias("success_rate"),
            round_scaled(F.avg(null_if_nan("response_time")), 3).alias(
                "avg_response_time"
            ),
            mean_of_hundredths(F.sum(engagement), F.count(engagement)).alias(
                "avg_engagement"
            ),
        )
    )


def arm_totals(
    log: DataFrame,
    group_by: Sequence[Column | str] = (),
    rules: Rules = DEFAULT_RULES,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the additive per-group totals that :func:`add_verdict` uses to compare the arms.

    For each arm these are ``prompts``, ``successes``, ``rated`` and ``rating_total``, prefixed
    with ``v1_`` or ``v2_``. ``weight`` is the number of prompts that each row represents.
    """
    rating = null_if_nan("feedback_rating")
    measures = {
        "prompts": F.lit(weight),
        "successes": F.when(is_success(rules), weight),
        "rated": F.when(rating.isNotNull(), weight),
        "rating_total": rating * weight,
    }
    agg_exprs = []
    for arm, label in rules.arms.items():
        in_arm = has_version(label)
        for name, value in measures.items():
            agg_exprs.append(
                F.zeroifnull(F.sum(F.when(in_arm, value))).alias(f"{arm}_{name}")
            )
    return log.groupBy(*group_by).agg(*agg_exprs)


def impute_missing_ratings(
    totals: DataFrame, rating_by_arm: Mapping[str, Column]
) -> DataFrame:
    """Impute unrated prompts in :func:`arm_totals` with each arm's given rating, if non-null."""
    imputed_columns = {}
    for arm, rating in rating_by_arm.items():
        prompt_count = F.col(f"{arm}_prompts")
        rated_count = F.col(f"{arm}_rated")
        imputed_total = F.zeroifnull((prompt_count - rated_count) * rating)
        imputed_columns[f"{arm}_rating_total"] = (
            F.col(f"{arm}_rating_total") + imputed_total
        )
        imputed_columns[f"{arm}_rated"] = F.nvl2(rating, prompt_count, rated_count)
    return totals.withColumns(imputed_columns)


def add_verdict(totals: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to the output of :func:`arm_totals`.

    Lifts are computed from the published three-decimal means, so readers can reproduce them.
    """
    avg_ratings, success_rates = (
        [
            round_scaled(F.try_divide(f"{arm}_{numerator}", f"{arm}_{denominator}"), 3)
            for arm in ARMS
        ]
        for numerator, denominator in (
            ("rating_total", "rated"),
            ("successes", "prompts"),
        )
    )
    rating_lift = lift_pct(*avg_ratings)
    success_lift = lift_pct(*success_rates)
    values = (
        winner(rating_lift, success_lift),
        *avg_ratings,
        rating_lift,
        *success_rates,
        success_lift,
    )
    return totals.withColumns(dict(zip(VERDICT_COLUMNS, values, strict=True)))


def compare_versions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with both arms' means, the lifts and the winner, even if an arm is empty."""
    return add_verdict(arm_totals(log, rules=rules)).select(*VERDICT_COLUMNS)


def attach_verdict(log: DataFrame, verdict: DataFrame) -> DataFrame:
    """Add the single-row result of :func:`compare_versions` to every prompt as literal columns."""
    verdict_row = verdict.first()
    return log.withColumns(
        {
            field.name: F.lit(verdict_row[field.name]).cast(field.dataType)
            for field in verdict.schema
        }
    )
