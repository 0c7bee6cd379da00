"""Schemas for the prompt log, the delivery feed and the dashboard table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOG_SCHEMA = StructType(
    [
        StructField("prompt_id", LongType()),
        StructField("user_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("prompt_text", StringType()),
        StructField("error_description", StringType()),
        StructField("feedback_rating", DoubleType()),
        StructField("completion_status", StringType()),
        StructField("response_time", DoubleType()),
        StructField("is_premium_user", BooleanType()),
        StructField("prompt_version", StringType()),
        StructField("sentiment_score", DoubleType()),
        StructField("user_segment", StringType()),
        StructField("prompt_type", StringType()),
        StructField("device_type", StringType()),
        StructField("location", StringType()),
    ]
)
LOG_COLUMNS = tuple(LOG_SCHEMA.names)
OPTIONAL_COLUMNS = ("prompt_type", "device_type", "location")
REQUIRED_COLUMNS = tuple(name for name in LOG_COLUMNS if name not in OPTIONAL_COLUMNS)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LOG_SCHEMA.fields,
    ]
)

# The 53 columns that dashboards depend on, in export order.
DASHBOARD_COLUMNS = tuple("""
    prompt_id user_id session_id timestamp date
    prompt_type user_segment prompt_version device_type location is_premium_user user_type
    feedback_rating response_time completion_status
    is_successful has_error is_high_rating is_fast_response
    hour day_of_week day_name month month_name time_period is_weekend is_business_hours
    word_count char_count has_question question_count
    has_code_keywords is_help_request is_creative_request
    sentiment_score sentiment_category is_positive_sentiment
    engagement_score is_premium is_power_user
    prompts_in_session session_duration_minutes session_type avg_session_rating
    is_version_v1 is_version_v2 ab_test_result
    v1_avg_rating v2_avg_rating rating_improvement_pct
    v1_success_rate v2_success_rate success_improvement_pct
    """.split())


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing any of ``columns``, listing all missing ones in the error."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns in ``df`` that have the given data type."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
