"""Tests for upserting deliveries into the stored log and refreshing its materialized views."""

from datetime import date, datetime

import pytest

from promptmill import build_dashboard
from promptmill.incremental.stored_log import StoredLog
from promptmill.incremental.views import (
    DailyKpiView,
    DashboardView,
    SessionView,
    diff_snapshots,
)
from promptmill.sources.folder import Folder
from promptmill.sources.replay import split_by_arrival_time
from promptmill.sources.tables import read_feed, read_log
from tests.comparing import assert_same_rows
from tests.rows import at, column, make_delivery, make_feed, make_log_from_columns
from tests.stops import stopped_before_commit


@pytest.fixture
def log(spark, tmp_path):
    """Return a stored log with three single-prompt sessions for one user across two dates."""
    stored_log = StoredLog(spark, tmp_path / "log")
    stored_log.store(
        make_log_from_columns(spark, timestamp=[at(0), at(50), at(days=40)])
    )
    return stored_log


def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, odd, tmp_path
):
    feed = read_feed(spark, odd)
    first, second, third = split_by_arrival_time(feed, "received_at")
    results = []
    for name, batches in {
        "at once": [feed],
        "jumbled": [third, first, second, first],
    }.items():
        stored_log = StoredLog(spark, tmp_path / name)
        stored_log.table.many_writes = stored_log.table.very_many_writes = 2
        stored_log.store(read_log(spark, odd))
        for batch in batches:
            stored_log.merge(batch)
        results.append(stored_log.read().collect())
        assert (
            stored_log.quarantine.read().count()
            == feed.filter("prompt_id IS NULL").count()
        )
    assert_same_rows(*results)


def test_interrupted_merge_can_be_retried(spark, log):
    batch = make_feed(
        spark, [make_delivery(1, feedback_rating=1.0), make_delivery(9, prompt_id=None)]
    )
    with stopped_before_commit(log.table):
        log.merge(batch)
    assert column(log.read(), "feedback_rating") == [4.0, 4.0, 4.0]
    log.merge(batch)
    assert column(log.read(), "feedback_rating") == [1.0, 4.0, 4.0]
    assert column(log.quarantine.read(), "delivery_id") == [9]


def test_store_refuses_to_overwrite_existing_log(spark, log):
    with pytest.raises(FileExistsError):
        log.store(make_log_from_columns(spark, prompt_id=[5]))


def test_late_arriving_prompt_merges_and_renumbers_sessions(spark, log, tmp_path):
    view = SessionView(log, tmp_path / "sessions")
    view.refresh()
    before = view.read()
    log.merge(make_feed(spark, [make_delivery(4, timestamp=at(25))]))
    view.refresh()
    changes = diff_snapshots(before, view.read(), ["session_id"])
    assert_same_rows(
        changes.select(
            "session_id", "change_type", "prompts_in_session", "session_end"
        ).collect(),
        [
            ("ann_session_1", "update", 3, at(50)),
            ("ann_session_2", "update", 1, at(days=40)),
            ("ann_session_3", "delete", 1, at(days=40)),
        ],
    )


def test_refresh_writes_only_affected_dates_and_deletes_empty_ones(
    spark, log, tmp_path
):
    view = DailyKpiView(log, tmp_path / "daily")
    view.refresh()
    log.merge(make_feed(spark, [make_delivery(3, timestamp=at(days=1))]))
    view.refresh()
    assert column(view.read(), "date", "date") == [date(2024, 3, 10), date(2024, 3, 11)]
    written_df = spark.read.parquet(view.table.latest().path)
    assert column(written_df, "date", "date") == [date(2024, 3, 11), date(2024, 4, 19)]


def test_daily_view_handles_year_one_timestamp_from_unset_clock(spark, log, tmp_path):
    view = DailyKpiView(log, tmp_path / "daily")
    view.refresh()
    log.merge(
        make_feed(
            spark, [make_delivery(4, timestamp=datetime(1, 1, 2), received_at=at(0))]
        )
    )
    view.refresh()
    assert column(view.read(), "date", "date")[0] == date(1, 1, 2)


@pytest.mark.parametrize("kind", [DailyKpiView, SessionView, DashboardView])
def test_view_catches_up_after_interrupted_refresh_and_compaction(
    spark, log, tmp_path, kind
):
    view = kind(log, tmp_path / "view")
    view.refresh()
    before = view.read().collect()
    log.merge(make_feed(spark, [make_delivery(1, user_id="bo", timestamp=at(days=3))]))
    with stopped_before_commit(view.table):
        view.refresh()
    assert_same_rows(view.read().collect(), before)

    log.table.compact()
    log.merge(
        make_feed(
            spark, [make_delivery(8, prompt_id=1, user_id="cy", timestamp=at(days=4))]
        )
    )
    view.refresh()
    log.table.compact()
    view.refresh()
    version = view.table.latest()
    view.refresh()
    rebuilt_view = kind(log, tmp_path / "new")
    rebuilt_view.refresh()
    assert view.table.latest() == version
    assert_same_rows(view.read().collect(), rebuilt_view.read().collect())


def test_stale_view_is_rebuilt_when_log_history_has_expired(
    spark, log, tmp_path, monkeypatch
):
    view = DailyKpiView(log, tmp_path / "daily")
    view.refresh()
    log.merge(make_feed(spark, [make_delivery(4)]))
    log.table.compact()
    expired_paths = log.table.unused_folders()
    real_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: self.path not in expired_paths and real_exists(self),
    )
    view.refresh()
    assert view.table.latest().is_snapshot
    assert column(view.read(), "prompts", "date") == [3, 1]


def test_refresh_recomputes_indirectly_affected_rows(spark, log, tmp_path):
    view = DashboardView(log, tmp_path / "dashboard")
    view.refresh()
    log.merge(
        make_feed(spark, [make_delivery(n, prompt_version="v2") for n in range(10, 17)])
    )
    view.refresh()
    assert set(column(view.read(), "user_type")) == {"Power User"}
    assert_same_rows(view.read().collect(), build_dashboard(log.read()).collect())
