"""Tests for the streaming jobs across micro-batches, crashes and restarts."""

import os
import time

import pytest

from promptmill.sources.replay import unpack_files
from promptmill.streaming.feed import read_feed_stream, replay_feed
from promptmill.streaming.job import STREAM_SETTINGS
from promptmill.streaming.records import (
    CsvIngest,
    DeduplicateDeliveries,
    PromptFeatures,
)
from promptmill.streaming.standings import LiveUserTypes, LiveVerdict
from promptmill.streaming.windows import FailureAlerts, HourlyKpis, LiveSessions
from tests.comparing import assert_same_rows
from tests.rows import (
    CSV_HEADER,
    at,
    column,
    make_delivery,
    make_feed,
    make_log_from_rows,
    make_log_from_columns,
    record,
)
from tests.stops import stopped_after_commit, stopped_before_commit
from tests.tasks import measure_max_stage_tasks


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands deliveries, then runs a job on all available input."""

    def land_and_run(job, *deliveries):
        if deliveries:
            make_feed(spark, deliveries).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        job.catch_up(read_feed_stream(spark, tmp_path / "landing"))

    return land_and_run


def test_prompt_at_max_allowed_lateness_merges_two_sessions(spark, tmp_path, deliver):
    job = LiveSessions(spark, tmp_path / "job")
    watermark_delivery = make_delivery(3, user_id="bo", timestamp=at(150))
    deliver(
        job,
        make_delivery(1, timestamp=at(0)),
        make_delivery(2, timestamp=at(60)),
        watermark_delivery,
    )
    too_late_delivery = make_delivery(
        5, timestamp=at(30), received_at=at(150, microseconds=1)
    )
    deliver(
        job, make_delivery(4, timestamp=at(30), received_at=at(150)), too_late_delivery
    )
    assert job.read().count() == 0

    job.declare_complete()
    deliver(job)
    assert_same_rows(
        job.read().collect(),
        [
            ("ann", at(0), at(60), 60.0, 3, 1.0, "Short Session"),
            ("bo", at(150), at(150), 0.0, 1, 1.0, "Single Query"),
        ],
    )
    assert column(job.set_aside(), "delivery_id") == [5]


def test_invalid_event_time_does_not_close_windows(spark, tmp_path, deliver):
    job = HourlyKpis(spark, tmp_path / "job")
    deliver(
        job,
        make_delivery(1),
        make_delivery(2, timestamp=at(days=300), received_at=at(0)),
    )
    deliver(
        job,
        make_delivery(3, timestamp=at(1)),
        make_delivery(4, timestamp=None, received_at=at(1)),
    )
    assert column(job.read(), "prompts", "hour_start") == [2]
    assert column(job.set_aside(), "delivery_id") == [2, 4]


def test_alert_is_emitted_only_after_window_closes(spark, tmp_path, deliver):
    job = FailureAlerts(spark, tmp_path / "job")
    deliver(job, *(make_delivery(n, completion_status=None) for n in range(5)))
    deliver(
        job,
        *(
            make_delivery(n, timestamp=at(20), received_at=at(100))
            for n in range(5, 11)
        ),
    )
    job.declare_complete(until=at(200))
    deliver(job)
    deliver(job, make_delivery(11, timestamp=at(210)))
    assert job.read().collect() == [(at(-45), at(15), 5, 5, 1.0)]


def test_hourly_kpis_recover_from_crash_before_commit(spark, tmp_path, deliver):
    job = HourlyKpis(spark, tmp_path / "job")
    deliver(job, make_delivery(1))
    with stopped_before_commit(job.hours):
        deliver(job, make_delivery(2))
    deliver(job, make_delivery(3))
    assert column(job.read(), "prompts", "hour_start") == [3]


def test_hourly_kpis_recover_from_crash_after_sink_write(spark, tmp_path, deliver):
    class CrashingHourlyKpis(HourlyKpis):
        def _store(self, changed_hours_df, batch_id):
            super()._store(changed_hours_df, batch_id)
            raise InterruptedError("made-up power cut")

    with pytest.raises(Exception, match="power cut"):
        deliver(CrashingHourlyKpis(spark, tmp_path / "job"), make_delivery(1))
    job = HourlyKpis(spark, tmp_path / "job")
    deliver(job, make_delivery(2))
    assert column(job.read(), "prompts", "hour_start") == [2]


def test_redeliveries_are_deduplicated_long_after_restart(spark, tmp_path, deliver):
    original_fields = {"prompt_id": None, "response_time": 0.0, "feedback_rating": None}
    deliver(
        DeduplicateDeliveries(spark, tmp_path / "job"),
        make_delivery(1, **original_fields),
    )
    duplicate_overrides = {
        "response_time": -0.0,
        "feedback_rating": float("nan"),
        "received_at": at(days=400),
    }
    job = DeduplicateDeliveries(spark, tmp_path / "job")
    correction = make_delivery(3, **original_fields, timestamp=at(microseconds=1))
    deliver(job, make_delivery(2, **original_fields | duplicate_overrides), correction)
    assert column(job.read(), "timestamp", "timestamp") == [at(0), at(microseconds=1)]


def test_imputation_median_stays_fixed_across_restarts(spark, tmp_path, deliver):
    for delivery_id, ratings in enumerate([[1.0, 2.0], [5.0]]):
        job = PromptFeatures(spark, tmp_path / "job")
        job.start_from(make_log_from_columns(spark, feedback_rating=ratings))
        deliver(job, make_delivery(delivery_id, feedback_rating=None))
    assert column(job.read(), "feedback_rating") == [1.5, 1.5]


@pytest.mark.parametrize("table", ["tally", "verdict"])
@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_after_commit])
def test_correction_is_applied_exactly_once_after_crash(
    spark, tmp_path, deliver, table, stopped
):
    job = LiveVerdict(spark, tmp_path / "job")
    deliver(
        job, make_delivery(1), make_delivery(2, received_at=at(9), feedback_rating=2.0)
    )
    assert job.read().first()[:5] == (2, 0, "Mixed Results", 3.0, None)

    version_correction = make_delivery(
        3, prompt_id=1, received_at=at(5), prompt_version="v2", feedback_rating=5.0
    )
    stale_correction = make_delivery(
        4, prompt_id=2, received_at=at(8), feedback_rating=1.0
    )
    with stopped(getattr(job, table)):
        deliver(job, version_correction, stale_correction)
    deliver(job)
    assert job.read().first()[:5] == (1, 1, "Mixed Results", 2.0, 5.0)


@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_after_commit])
def test_user_type_is_promoted_exactly_once_after_crash(
    spark, tmp_path, deliver, stopped
):
    job = LiveUserTypes(spark, tmp_path / "job")
    job.start_from(make_log_from_rows(spark, [{}, {}]))
    assert job.read().collect() == [("ann", 2, "Casual User", "Casual User", at(0))]
    with stopped(job.users):
        other_user_delivery = make_delivery(4, prompt_id=1, user_id="bo")
        deliver(
            job,
            make_delivery(2),
            make_delivery(3, timestamp=at(7)),
            other_user_delivery,
        )
    job.start_from(make_log_from_rows(spark, []))
    deliver(job, make_delivery(5, prompt_id=3))
    assert_same_rows(
        job.read().collect(),
        [
            ("ann", 3, "Regular User", "Casual User", at(7)),
            ("bo", 1, "Casual User", None, at(0)),
        ],
    )


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CsvIngest(spark, tmp_path / "job", landing_dir)
    (landing_dir / "first [1] 50%+.csv").write_text(
        f"{CSV_HEADER}\n{record(prompt_id=1)}\n"
    )
    (landing_dir / "broken.csv").write_text("a,b\n1,2\n")
    (landing_dir / "empty.csv").write_text("")
    job.catch_up(job.arrivals())
    (landing_dir / "second.csv").write_text(f"{CSV_HEADER}\n{record(prompt_id=2)}\n")
    with stopped_before_commit(job.log.table):
        job.catch_up(job.arrivals())
    job.catch_up(job.arrivals())
    (landing_dir / "also empty.csv").write_text("")
    job.catch_up(job.arrivals())
    assert column(job.read(), "source_file") == ["first [1] 50%+.csv", "second.csv"]
    assert column(job.log.quarantined(), "source_file") == ["broken.csv"]


def test_file_discovery_does_not_launch_task_per_subdirectory(spark, tmp_path):
    for prompt_id in range(300):
        subdir = tmp_path / "landing" / str(prompt_id)
        subdir.mkdir(parents=True)
        (subdir / "log.csv").write_text(
            f"{CSV_HEADER}\n{record(prompt_id=prompt_id)}\n"
        )
    job = CsvIngest(spark, tmp_path / "job", tmp_path / "landing")
    assert measure_max_stage_tasks(spark, lambda: job.catch_up(job.arrivals())) < 150
    assert column(job.read(), "prompt_id") == list(range(300))


def test_cluster_replay_does_not_create_subdirectory_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    archive_df = spark.createDataFrame(
        [(1, "a,é"), (2, "")], "file_id long, csv_text string"
    )
    unpack_files(archive_df, f"file:{tmp_path}/landing")
    contents_by_filename = {
        file.name: file.read_bytes() for file in (tmp_path / "landing").glob("*.csv")
    }
    assert contents_by_filename == {"1.csv": "a,é".encode(), "2.csv": b""}


def test_files_with_year_old_mtime_are_ingested_exactly_once(spark, tmp_path):
    csv_landing_dir = tmp_path / "csv"
    feed_landing_dir = tmp_path / "feed"
    csv_landing_dir.mkdir()
    ingest_job = CsvIngest(spark, tmp_path / "ingest", csv_landing_dir)
    dedup_job = DeduplicateDeliveries(spark, tmp_path / "resends")
    seen_files = set()
    for prompt_id, age_in_days in enumerate([0, 365, 0]):
        (csv_landing_dir / f"{prompt_id}.csv").write_text(
            f"{CSV_HEADER}\n{record(prompt_id=prompt_id)}\n"
        )
        make_feed(spark, [make_delivery(prompt_id)]).write.mode("append").parquet(
            str(feed_landing_dir)
        )
        for file in {
            *csv_landing_dir.iterdir(),
            *feed_landing_dir.iterdir(),
        } - seen_files:
            os.utime(file, (time.time() - age_in_days * 86_400,) * 2)
            seen_files.add(file)
        ingest_job.catch_up(ingest_job.arrivals())
        dedup_job.catch_up(read_feed_stream(spark, feed_landing_dir))
    assert (
        column(ingest_job.read(), "prompt_id")
        == column(dedup_job.read(), "prompt_id")
        == [0, 1, 2]
    )


def test_starting_job_does_not_modify_session_config(spark, tmp_path):
    job = DeduplicateDeliveries(spark, tmp_path / "job")
    replay_feed(
        job, make_feed(spark, [make_delivery(1)]), tmp_path / "landing", batch_count=1
    )
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)
