"""Prompt outcome metrics, as expressions over the standard log columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag, null_if_nan, round_scaled, share
from promptmill.rules import DEFAULT_RULES, Rules


def is_success(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the status equals the success status. Null-safe: null counts as a failure."""
    return F.equal_null("completion_status", F.lit(rules.success_status))


def success_rate(rules: Rules = DEFAULT_RULES) -> Column:
    """Aggregate: the fraction of prompts in a group that succeeded."""
    return share(is_success(rules))


def is_high_rating(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the rating is high; null if the rating is missing."""
    return null_if_nan("feedback_rating") >= rules.high_rating_from


def is_low_rating(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the rating is low; null if the rating is missing."""
    return null_if_nan("feedback_rating") <= rules.low_rating_up_to


def is_fast_response(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the response was fast; null if the response time is missing."""
    return null_if_nan("response_time") <= rules.fast_seconds_up_to


def is_slow_response(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the response was slow; null if the response time is missing."""
    return null_if_nan("response_time") > rules.slow_seconds_above


def speed_band(rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket the response time as 'Fast', 'Medium' or 'Slow', or 'Unknown' if missing."""
    return (
        F.when(is_fast_response(rules), "Fast")
        .when(is_slow_response(rules), "Slow")
        .when(null_if_nan("response_time").isNotNull(), "Medium")
        .otherwise("Unknown")
    )


def sentiment_category(rules: Rules = DEFAULT_RULES) -> Column:
    """Label sentiment 'Positive' or 'Negative', or 'Neutral' if within the margin or missing."""
    score = null_if_nan("sentiment_score")
    margin = rules.neutral_sentiment_within
    return (
        F.when(score > margin, "Positive")
        .when(score < -margin, "Negative")
        .otherwise("Neutral")
    )


def has_version(version: str) -> Column:
    """Return whether the prompt version equals ``version``. Never null."""
    return F.equal_null("prompt_version", F.lit(version))


def in_experiment(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the prompt belongs to one of the two A/B test arms."""
    return F.col("prompt_version").isin(*rules.arms.values())


def engagement_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the weighted sum of rating, success and ``word_count``, rounded to two decimals.

    Scores often fall on a rounding tie, so reordering these operations can change the result.
    """
    success_points = flag(is_success(rules)) * rules.success_points
    length_points = F.least(
        F.col("word_count") / rules.words_per_length_point,
        F.lit(rules.max_length_points),
    )
    score = (
        F.col("feedback_rating") * rules.rating_weight
        + success_points * rules.success_weight
        + length_points * rules.length_weight
    )
    return round_scaled(score, 2)
