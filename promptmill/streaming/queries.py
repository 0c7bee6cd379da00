"""Queries that replay archived deliveries through each streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.scaling.scratch import create_scratch_dir
from promptmill.sources.replay import split_by_arrival_time, unpack_files, with_file_ids
from promptmill.sources.tables import read_feed, read_log, read_table
from promptmill.streaming.feed import replay_feed
from promptmill.streaming.job import StreamJob
from promptmill.streaming.records import (
    CsvIngest,
    DeduplicateDeliveries,
    PromptFeatures,
)
from promptmill.streaming.standings import LiveUserTypes, LiveVerdict
from promptmill.streaming.windows import FailureAlerts, HourlyKpis, LiveSessions


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archived CSV exports through a landing directory and return the typed log."""
    job = CsvIngest(
        spark, create_scratch_dir(spark, "ingest"), create_scratch_dir(spark, "landing")
    )
    for files_df in split_by_arrival_time(
        read_table(spark, tables_dir, "prompt_log_files"), "landed_at"
    ):
        unpack_files(files_df, job.landing)
        job.catch_up(job.arrivals())
    return with_file_ids(job.read())


def stream_prompt_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the main features per delivery, imputing missing ratings with the historical median."""
    job = PromptFeatures(spark, create_scratch_dir(spark, "features"))
    job.start_from(read_log(spark, tables_dir))
    return _replay(job, tables_dir).select(
        "delivery_id",
        "prompt_id",
        "feedback_rating",
        "date",
        "hour",
        "time_period",
        "is_weekend",
        "is_business_hours",
        "word_count",
        "char_count",
        "has_question",
        "question_count",
        "has_code_keywords",
        "is_help_request",
        "is_creative_request",
        "is_successful",
        "is_high_rating",
        "is_fast_response",
        "sentiment_category",
        "engagement_score",
    )


def stream_drop_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the delivered records, dropping resends and keeping corrections."""
    return _replay(
        DeduplicateDeliveries(spark, create_scratch_dir(spark, "records")), tables_dir
    )


def stream_hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute KPIs for on-time deliveries by clock hour and prompt version."""
    return _replay(HourlyKpis(spark, create_scratch_dir(spark, "hourly")), tables_dir)


def stream_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find one-hour sliding windows where at least half of five or more on-time deliveries failed."""
    return _replay(
        FailureAlerts(spark, create_scratch_dir(spark, "alerts")), tables_dir
    )


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group on-time deliveries into user sessions."""
    return _replay(
        LiveSessions(spark, create_scratch_dir(spark, "sessions")), tables_dir
    )


def stream_ab_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the live A/B test verdict, with corrections superseding earlier deliveries."""
    return _replay(LiveVerdict(spark, create_scratch_dir(spark, "verdict")), tables_dir)


def stream_user_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap the live user table from the historical log and update it from the feed."""
    job = LiveUserTypes(spark, create_scratch_dir(spark, "users"))
    job.start_from(read_log(spark, tables_dir))
    return _replay(job, tables_dir)


def _replay(job: StreamJob, tables_dir: str) -> DataFrame:
    return replay_feed(
        job, read_feed(job.spark, tables_dir), create_scratch_dir(job.spark, "landing")
    )
