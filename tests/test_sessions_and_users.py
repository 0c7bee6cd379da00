"""Edge-case tests for sessionization, user types, version comparison and the KPI summary."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from promptmill import Rules, build_dashboard
from promptmill.functions.labels import session_type, user_type
from promptmill.operators.cleaning import fill_ratings
from promptmill.operators.sessions import (
    attach_sessions,
    sessionize_events,
    build_session_table,
    sessionize,
)
from promptmill.operators.summary import summarize
from promptmill.operators.versions import compare_versions
from promptmill.sources.tables import read_log
from tests.comparing import assert_same_rows
from tests.rows import at, column, make_log_from_rows, make_log_from_columns


@pytest.mark.parametrize("label", [sessionize, attach_sessions])
def test_session_ends_only_when_inactivity_exceeds_gap(spark, either_way, label):
    timestamps = [
        at(0),
        at(30),
        at(60),
        at(90, microseconds=1),
        at(120, microseconds=1),
        None,
        None,
    ]
    session_numbers = [1, 1, 1, 2, 2, 3, 4]
    sessionized_df = label(make_log_from_columns(spark, timestamp=timestamps))
    assert column(sessionized_df, "session_id") == [
        f"ann_session_{number}" for number in session_numbers
    ]


def test_session_gap_is_configurable(spark):
    log_df = make_log_from_columns(spark, timestamp=[at(0), at(7), at(15)])
    sessions_df = build_session_table(log_df, Rules(session_gap_minutes=7))
    assert column(sessions_df, "session_duration_minutes", "session_id") == [7.0, 0.0]


def test_anonymous_prompts_are_not_grouped_into_sessions(spark):
    sessionized_df = attach_sessions(
        make_log_from_columns(spark, user_id=[None, None], feedback_rating=[1.0, 5.0])
    )
    column_names = "session_id prompts_in_session session_duration_minutes session_type avg_session_rating"
    expected = [(None, 1, 0.0, "Single Query", rating) for rating in (1.0, 5.0)]
    assert_same_rows(sessionized_df.select(*column_names.split()).collect(), expected)


def test_duplicate_prompt_id_does_not_fan_out_rows_or_mix_sessions(spark):
    sessionized_df = attach_sessions(
        make_log_from_columns(spark, prompt_id=[1, 1], user_id=["ann", "bo"])
    )
    assert column(sessionized_df, "session_id", "user_id") == [
        "ann_session_1",
        "bo_session_1",
    ]


def test_attached_session_metrics_match_session_table(spark, odd, either_way):
    log_df = fill_ratings(read_log(spark, odd))
    column_names = [
        "session_id",
        "prompts_in_session",
        "session_duration_minutes",
        "avg_session_rating",
    ]
    sessionized_df = attach_sessions(log_df)
    assert sessionized_df.count() == log_df.count()
    assert_same_rows(
        sessionized_df.dropna(subset="session_id")
        .select(*column_names)
        .distinct()
        .collect(),
        build_session_table(log_df).select(*column_names).collect(),
    )


def test_dashboard_is_independent_of_input_order_and_partitioning(
    spark, odd, split_hot_groups
):
    log_df = read_log(spark, odd)
    shuffled_df = log_df.repartition(7).sortWithinPartitions(F.desc("prompt_text"))
    assert_same_rows(
        build_dashboard(shuffled_df).collect(), build_dashboard(log_df).collect()
    )


def test_sessionize_events_accepts_custom_user_and_time_columns(spark):
    clicks_df = make_log_from_columns(
        spark, timestamp=[at(0), at(10), at(50)]
    ).selectExpr("5 AS visitor", "timestamp AS clicked_at")
    sessions_df = sessionize_events(
        clicks_df, user_column="visitor", time_column="clicked_at"
    )
    expected = [
        (5, 1, 2, at(0), at(10), 10.0, "Short Session"),
        (5, 2, 1, at(50), at(50), 0.0, "Single Query"),
    ]
    assert sessions_df.columns[0] == "visitor"
    assert_same_rows(sessions_df.collect(), expected)


def test_session_and_user_type_thresholds(spark):
    label_rows = (
        spark.range(11)
        .select(session_type(F.col("id")), user_type(F.col("id")))
        .collect()
    )
    session_types, user_types = (
        [row[col_index].split()[0] for row in label_rows] for col_index in (0, 1)
    )
    assert session_types == [
        "Short",
        "Single",
        *["Short"] * 2,
        *["Medium"] * 3,
        *["Long"] * 4,
    ]
    assert user_types == [*["Casual"] * 3, *["Regular"] * 7, "Power"]


def make_variant_prompts(version, rating, success_count):
    statuses = ["Success"] * success_count + ["Error"] * (2 - success_count)
    prompt = {"prompt_version": version, "feedback_rating": rating}
    return [{**prompt, "completion_status": status} for status in statuses]


@pytest.mark.parametrize(
    ("prompts", "winner", "rating_lift", "success_lift"),
    [
        (
            make_variant_prompts("v1", 2.0, 1) + make_variant_prompts("v2", 3.0, 2),
            "V2 Wins",
            50.0,
            100.0,
        ),
        (
            make_variant_prompts("v1", 4.0, 2) + make_variant_prompts("v2", 3.0, 1),
            "V1 Wins",
            -25.0,
            -50.0,
        ),
        (
            make_variant_prompts("v1", 4.0, 1) + make_variant_prompts("v2", 3.0, 2),
            "Mixed Results",
            -25.0,
            100.0,
        ),
        (
            make_variant_prompts("v1", 2.0, 1) + make_variant_prompts("v2", 3.0, 1),
            "Mixed Results",
            50.0,
            0.0,
        ),
        (
            make_variant_prompts("v1", 2.0, 0) + make_variant_prompts("v2", 3.0, 1),
            "V2 Wins",
            50.0,
            math.inf,
        ),
        (
            make_variant_prompts("v1", 0.0, 2) + make_variant_prompts("v2", -1.0, 1),
            "V1 Wins",
            -math.inf,
            -50.0,
        ),
        (
            make_variant_prompts("v1", 2.0, 0) + make_variant_prompts("v2", 3.0, 0),
            "Mixed Results",
            50.0,
            None,
        ),
        (
            make_variant_prompts("v1", 2.0, 1) + make_variant_prompts("V2", 3.0, 2),
            "Mixed Results",
            None,
            None,
        ),
    ],
)
def test_ab_winner_and_lifts(spark, prompts, winner, rating_lift, success_lift):
    comparison = compare_versions(make_log_from_rows(spark, prompts)).first()
    assert comparison.ab_test_result == winner
    assert comparison.rating_improvement_pct == rating_lift
    assert comparison.success_improvement_pct == success_lift


def test_control_and_treatment_versions_are_configurable(spark):
    log_df = make_log_from_rows(
        spark, make_variant_prompts("v2", 2.0, 1) + make_variant_prompts("v3", 3.0, 2)
    )
    comparison = compare_versions(
        log_df, Rules(control_version="v2", treatment_version="v3")
    ).first()
    assert (comparison.v1_avg_rating, comparison.v2_avg_rating) == (2.0, 3.0)


def test_peak_ties_resolve_to_earliest_hour_and_alphabetically_first_day(spark):
    monday = datetime(2024, 1, 1, 3)
    friday = datetime(2024, 1, 5, 9)
    kpis = summarize(
        build_dashboard(make_log_from_columns(spark, timestamp=[monday, friday]))
    ).first()
    assert (kpis.peak_hour, kpis.busiest_day) == (3, "Friday")
