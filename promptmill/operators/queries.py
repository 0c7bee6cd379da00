"""Standalone queries that each run one stage of the dashboard job on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.operators import cleaning, features, sessions, topics, users, versions
from promptmill.sources.tables import read_log, read_table


def clean_prompt_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the log with missing texts and ratings filled and the prompt text normalised."""
    return cleaning.clean_log(read_log(spark, tables_dir))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return calendar fields, time period, and weekend and business-hours flags per prompt."""
    return features.add_time_features(read_log(spark, tables_dir)).select(
        "prompt_id",
        "timestamp",
        "hour",
        "day_of_week",
        "day_name",
        "month",
        "month_name",
        "year",
        "date",
        "time_period",
        "is_weekend",
        "is_business_hours",
    )


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return length and question features and code, help and creative intent flags per prompt."""
    return features.add_text_features(
        cleaning.add_clean_text(read_log(spark, tables_dir))
    ).select(
        "prompt_id",
        "word_count",
        "char_count",
        "has_question",
        "question_count",
        "has_code_keywords",
        "is_help_request",
        "is_creative_request",
    )


def business_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return outcome, plan, version and sentiment flags and the engagement score per prompt."""
    log = features.add_word_count(cleaning.fill_ratings(read_log(spark, tables_dir)))
    return features.add_business_metrics(log).select(
        "prompt_id",
        "is_successful",
        "has_error",
        "is_high_rating",
        "is_low_rating",
        "is_fast_response",
        "is_slow_response",
        "is_premium",
        "is_version_v1",
        "is_version_v2",
        "sentiment_category",
        "is_positive_sentiment",
        "engagement_score",
    )


def sessionize_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prompt's per-user sequence number, time since the previous prompt and session."""
    log = read_log(spark, tables_dir).select("prompt_id", "user_id", "timestamp")
    return sessions.sessionize(log).select(
        *log.columns,
        "user_position",
        "time_diff_minutes",
        "is_new_session",
        "session_number",
        "session_id",
    )


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per session with its size, time span, mean rating, success rate and type."""
    return sessions.build_session_table(
        cleaning.fill_ratings(read_log(spark, tables_dir))
    )


def prompt_session_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prompt with the id, size, duration, type and mean rating of its session."""
    log = read_log(spark, tables_dir).select(
        "prompt_id", "user_id", "timestamp", "feedback_rating", "completion_status"
    )
    return sessions.attach_sessions(cleaning.fill_ratings(log)).drop(
        "feedback_rating", "completion_status", "user_prompt_count"
    )


def event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize the ``events`` table, an interaction log with its own schema."""
    events = read_table(spark, tables_dir, "events")
    return sessions.sessionize_events(events, user_column="user_id", time_column="ts")


def variant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean rating, success rate, response time and engagement for both prompt versions."""
    return versions.version_means(features.add_engagement(read_log(spark, tables_dir)))


def ab_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rating and success lifts of version v2 over v1, and the winner."""
    return versions.compare_versions(cleaning.fill_ratings(read_log(spark, tables_dir)))


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one profile per user with prompt count, mean outcomes, first plan and user type."""
    return users.user_profiles(read_log(spark, tables_dir))


def prompt_user_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prompt with its sender's user type."""
    log = read_log(spark, tables_dir).select("prompt_id", "user_id")
    with_user_types = users.add_user_types(users.attach_prompt_counts(log))
    return with_user_types.select(
        *log.columns, "user_type", "is_power_user", "is_regular_user"
    )


def topic_keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each prompt with the topics whose keywords it contains, using ``topic_keywords``."""
    keywords = read_table(spark, tables_dir, "topic_keywords")
    tagged = topics.tag_topics(read_log(spark, tables_dir), keywords)
    return tagged.select("prompt_id", "topics", "topic_count")
