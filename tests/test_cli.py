"""Tests for the command-line interface."""

import json
from pathlib import Path

from promptmill.catalog import discover_queries
from promptmill.cli import main
from promptmill.sources.store import KeyedTable
from promptmill.streaming.standings import LiveUserTypes
from promptmill.streaming.windows import LiveSessions
from tests.rows import (
    EXAMPLE_CSV_PATH,
    at,
    column,
    make_delivery,
    make_feed,
    make_log_from_rows,
)


def run(*args):
    return main([str(arg) for arg in args])


def test_export_writes_files_and_reports_kpis(spark, tmp_path, capsys):
    assert (
        run("export", EXAMPLE_CSV_PATH, tmp_path, "--rules", '{"power_user_from": 4}')
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["total_records"], report["power_user_share"]) == (16, 14 / 16)
    assert list(Path(report["csv_folder"]).glob("*.csv"))


def test_export_runs_only_selected_stages(spark, tmp_path, capsys):
    assert (
        run("export", EXAMPLE_CSV_PATH, tmp_path, "--stages", "cleaning", "time") == 0
    )
    (csv_path,) = Path(json.loads(capsys.readouterr().out)["csv_folder"]).glob("*.csv")
    header = csv_path.read_text().partition("\n")[0].split(",")
    assert "hour" in header
    assert "word_count" not in header


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert run("export", tmp_path / "nowhere", tmp_path / "out") == 1
    assert "nowhere" in capsys.readouterr().err


def test_load_and_audit(spark, tmp_path, capsys):
    assert run("load", EXAMPLE_CSV_PATH, tmp_path) == 0
    assert json.loads(capsys.readouterr().out) == {"accepted": 16, "quarantined": 0}
    assert run("audit", EXAMPLE_CSV_PATH) == 0
    assert "loaded" in capsys.readouterr().out


def test_listed_queries_can_be_run(spark, odd, tmp_path, capsys):
    assert run("list") == 0
    assert "usage_heatmap: " in capsys.readouterr().out
    assert run("query", "usage_heatmap", odd, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 168


def test_deliveries_can_be_merged_and_streamed(spark, tmp_path):
    log_path = tmp_path / "log"
    feed_path = tmp_path / "feed"
    make_log_from_rows(spark, [{}]).write.parquet(str(log_path))
    make_feed(spark, [make_delivery(2, timestamp=at(days=1))]).write.parquet(
        str(feed_path)
    )
    assert run("store", log_path, tmp_path / "stored") == 0
    assert run("merge", feed_path, tmp_path / "stored", "--refresh", "daily") == 0
    assert (
        KeyedTable(spark, tmp_path / "stored" / "daily", ["date"]).read().count() == 2
    )
    assert (
        run("stream", "user-types", feed_path, tmp_path / "live", "--history", log_path)
        == 0
    )
    assert column(
        LiveUserTypes(spark, tmp_path / "live").read(), "prompt_count", "user_id"
    ) == [2]


def test_complete_flag_finalizes_stream_and_late_rows_are_reported_as_dropped(
    spark, tmp_path, capsys
):
    feed_path = tmp_path / "feed"
    output_path = tmp_path / "live"
    for run_index, options in enumerate([["--complete"], []]):
        make_feed(spark, [make_delivery(run_index)]).write.mode("append").parquet(
            str(feed_path)
        )
        assert run("stream", "sessions", feed_path, output_path, *options) == 0
        assert json.loads(capsys.readouterr().out) == {
            "dropped_by_watermark": run_index
        }
        assert column(
            LiveSessions(spark, output_path).read(), "prompts_in_session", "user_id"
        ) == [1]


def test_readme_documents_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"- `{name}`: " not in readme] == []
