"""Per-prompt features. They are stateless and row-level, so they also work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions import clock, outcomes, text
from promptmill.functions.numeric import flag, holds
from promptmill.operators.cleaning import fill_ratings
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.skew import repartition_small_input

TEXT_FEATURES = (
    "word_count",
    "char_count",
    "has_question",
    "question_count",
    *DEFAULT_RULES.intents,
)


def week_hour_labels(
    day_of_week: Column, hour: Column, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return the dashboard labels for a day and hour. Business hours also apply on weekends."""
    is_business_hours = hour.between(
        rules.first_business_hour, rules.last_business_hour
    )
    return {
        "day_name": clock.day_name(day_of_week),
        "time_period": clock.day_part(hour),
        "is_weekend": holds(day_of_week >= clock.SATURDAY),
        "is_business_hours": holds(is_business_hours),
    }


def add_time_features(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add calendar fields, the time-of-day period, and the weekend and business-hours flags."""
    hour = F.hour("timestamp")
    day_of_week = F.weekday("timestamp")
    month = F.month("timestamp")
    return log.withColumns(
        {
            "date": F.to_date("timestamp"),
            "year": F.year("timestamp"),
            "month": month,
            "month_name": clock.month_name(month),
            "day_of_week": day_of_week,
            "hour": hour,
            **week_hour_labels(day_of_week, hour, rules),
        }
    )


def add_text_features(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add length, question and intent features derived from ``prompt_text_clean``.

    Keywords match as substrings and intents are not mutually exclusive: "classic history" is
    flagged as both a code request and a creative request.
    """
    cleaned_text = F.col("prompt_text_clean")
    search_text = F.col("_searchable")
    features = {
        "word_count": text.word_count(cleaned_text),
        "char_count": F.length(cleaned_text),
        "has_question": cleaned_text.contains("?"),
        "question_count": text.question_count(cleaned_text),
    }
    for name, keywords in rules.intents.items():
        features[name] = text.contains_any(
            search_text, map(text.fold_keyword, keywords)
        )
    return (
        log.withColumn("_searchable", text.fold_case_variants(cleaned_text))
        .withColumns(features)
        .drop("_searchable")
    )


def add_business_metrics(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the 0/1 indicators, the sentiment category and the engagement score.

    Requires filled ratings and ``word_count``. A null premium flag fails the job, since either
    default would bias the premium share.
    """
    succeeded = outcomes.is_success(rules)
    sentiment = outcomes.sentiment_category(rules)
    conditions = {
        "is_successful": succeeded,
        "has_error": ~succeeded,
        "is_high_rating": outcomes.is_high_rating(rules),
        "is_low_rating": outcomes.is_low_rating(rules),
        "is_fast_response": outcomes.is_fast_response(rules),
        "is_slow_response": outcomes.is_slow_response(rules),
        "is_version_v1": outcomes.has_version(rules.control_version),
        "is_version_v2": outcomes.has_version(rules.treatment_version),
        "is_positive_sentiment": sentiment == "Positive",
    }
    null_premium_error = F.raise_error(F.lit("is_premium_user must not be null"))
    return log.withColumns(
        {
            **{name: flag(condition) for name, condition in conditions.items()},
            "is_premium": F.coalesce(
                F.col("is_premium_user").cast("int"), null_premium_error
            ),
            "sentiment_category": sentiment,
            "engagement_score": outcomes.engagement_score(rules),
        }
    )


def add_word_count(log: DataFrame) -> DataFrame:
    """Add only ``word_count`` to a raw log."""
    return (
        repartition_small_input(log)
        .withColumn("_squeezed", text.normalize_whitespace("prompt_text"))
        .withColumn("word_count", text.word_count(F.col("_squeezed")))
        .drop("_squeezed")
    )


def add_engagement(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill the ratings of a log that hasn't been cleaned, and add ``engagement_score``."""
    with_word_count = add_word_count(fill_ratings(log))
    return with_word_count.withColumn(
        "engagement_score", outcomes.engagement_score(rules)
    )
