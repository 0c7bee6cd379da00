"""Incremental jobs that store ``prompt_logs`` in a scratch directory and merge ``prompt_feed``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.incremental.stored_log import StoredLog
from promptmill.incremental.views import (
    DailyKpiView,
    DashboardView,
    LogView,
    SessionView,
    diff_snapshots,
)
from promptmill.scaling.scratch import create_scratch_dir
from promptmill.schema import LOG_COLUMNS
from promptmill.sources.replay import split_by_arrival_time
from promptmill.sources.tables import read_feed, read_log


def upsert_prompt_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert new prompts, resends and corrections batch by batch and return the stored log."""
    log = _create_stored_log(spark, tables_dir)
    for batch in _read_feed_batches(spark, tables_dir):
        log.merge(batch)
    return log.read().select(*LOG_COLUMNS, "delivery_id")


def bi_dataset_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the published dashboard table after merging the whole feed and refreshing."""
    view = DashboardView(
        _create_stored_log(spark, tables_dir), create_scratch_dir(spark, "dashboard")
    )
    _, refreshed = _build_and_refresh_view(view, [read_feed(spark, tables_dir)])
    return refreshed


def incremental_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sessions that the feed inserts, updates or deletes in a stored session table."""
    view = SessionView(
        _create_stored_log(spark, tables_dir), create_scratch_dir(spark, "sessions")
    )
    initial, final = _build_and_refresh_view(
        view, _read_feed_batches(spark, tables_dir)
    )
    return diff_snapshots(initial, final, ["session_id"])


def incremental_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily KPIs after merging the feed, with each date's pre-merge prompt count."""
    view = DailyKpiView(
        _create_stored_log(spark, tables_dir), create_scratch_dir(spark, "daily")
    )
    initial, final = _build_and_refresh_view(
        view, _read_feed_batches(spark, tables_dir)
    )
    initial_counts = initial.select("date", F.col("prompts").alias("prompts_before"))
    return final.join(initial_counts, "date", "left").fillna(0, ["prompts_before"])


def _create_stored_log(spark: SparkSession, tables_dir: str) -> StoredLog:
    log = StoredLog(spark, create_scratch_dir(spark, "log"))
    log.store(read_log(spark, tables_dir))
    return log


def _read_feed_batches(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return split_by_arrival_time(read_feed(spark, tables_dir), "received_at")


def _build_and_refresh_view(
    view: LogView | DashboardView, batches: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Build the view, refresh it after each batch, and return its initial and final snapshots."""
    view.refresh()
    initial = view.read()
    for batch in batches:
        view.log.merge(batch)
        view.refresh()
    return initial, view.read()
