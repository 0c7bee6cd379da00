"""Tests for the physical plan properties that determine how the main jobs scale."""

import os
import re
from pathlib import Path

import pytest

from promptmill.catalog import discover_queries
from promptmill.incremental.stored_log import StoredLog
from promptmill.operators.time_order import rank_by_time
from promptmill.scaling.scratch import materialize
from promptmill.scaling.skew import HOT_KEY_ROWS_SETTING, LOOKUP_ROWS_SETTING
from promptmill.sources.csv_logs import parse_documents
from promptmill.sources.tables import read_table
from tests.rows import at, column, make_delivery, make_feed, make_log_from_columns

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def static_plans(setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def large_tables(monkeypatch):
    """Return the path to a 100,000-prompt dataset, treated as having an input split per core."""
    monkeypatch.setattr("promptmill.scaling.skew._BYTES_THAT_FILL_A_CORE", 1)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def count_text_shuffles(plan):
    text_columns = {"prompt_text", "prompt_text_clean", "error_description"}
    return sum(bool(columns & text_columns) for columns in get_shuffled_columns(plan))


def test_dashboard_scans_text_once_without_shuffling_it(spark, large_tables, explain):
    plan = explain(QUERIES["bi_dataset"](spark, large_tables))
    (prompt_columns,) = [
        columns for columns in get_shuffled_columns(plan) if "word_count" in columns
    ]
    assert not prompt_columns & {"day_name", "ab_test_result"}
    assert count_text_shuffles(plan) == 0
    assert len(re.findall("ReadSchema: .*prompt_text", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["time_features", "text_features", "business_metrics"])
def test_per_prompt_features_need_no_shuffle(spark, large_tables, explain, name):
    plan = explain(QUERIES[name](spark, large_tables))
    assert not get_shuffled_columns(plan)
    assert plan.count("regexp_replace") <= 1


def test_log_too_small_to_split_is_repartitioned_round_robin(spark, explain):
    small_data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    plan = explain(QUERIES["text_features"](spark, small_data_dir))
    assert count_text_shuffles(plan) == plan.count("RoundRobinPartitioning") == 1


def test_ranking_shuffles_text_once_with_skewed_timestamps(spark, explain, setting):
    setting(HOT_KEY_ROWS_SETTING, 20)
    timestamps = [at(0)] * 100 + [at(seconds=40 * n - 1990) for n in range(100)]
    ranked_df = rank_by_time(
        materialize(make_log_from_columns(spark, timestamp=timestamps).repartition(4)),
        4,
    )
    assert count_text_shuffles(explain(ranked_df)) == 1
    assert column(ranked_df, "time_rank") == [
        1 + sum(t < timestamp for t in timestamps) for timestamp in timestamps
    ]


@pytest.mark.parametrize("few_changes", [True, False])
def test_merged_log_read_prunes_partitions_and_shuffles_only_keys(
    spark, tmp_path, explain, setting, few_changes
):
    setting(HOT_KEY_ROWS_SETTING, 4)
    setting(LOOKUP_ROWS_SETTING, 1000 if few_changes else 0)
    log = StoredLog(spark, tmp_path)
    log.store(make_log_from_columns(spark, prompt_id=[None] * 50 + [1, 2]))
    log.merge(make_feed(spark, [make_delivery(1), make_delivery(3)]))
    march_df = log.read().filter("month = DATE '2024-03-01'")
    plan = explain(march_df)
    assert re.search(r"PartitionFilters: \[.*2024-03-01", plan)
    assert all(columns == {"_key"} for columns in get_shuffled_columns(plan))
    assert plan.count("Bucketed: true") == (0 if few_changes else 1)
    assert march_df.count() == 53


@pytest.mark.parametrize(
    "name", ["session_stats", "prompt_session_context", "kpi_summary", "ab_verdict"]
)
def test_unused_text_column_is_pruned(spark, tables, explain, name):
    assert "prompt_text" not in explain(QUERIES[name](spark, tables))


def test_top_users_applies_partial_group_limit_before_segment_shuffle(
    spark, tables, explain
):
    plan = explain(QUERIES["top_users_per_segment"](spark, tables))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_wide_table_codegen_stays_under_jit_method_size_limit(spark, tables, explain):
    files_df = read_table(spark, tables, "prompt_log_files")
    for df in (QUERIES["bi_dataset"](spark, tables), parse_documents(files_df)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000
