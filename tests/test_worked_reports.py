"""Test reports on small datasets against hand-calculated expected values."""

import math
from datetime import date

from promptmill.catalog import discover_queries
from promptmill.operators.sessions import sessionize_events
from promptmill.reports.significance import bootstrap_lifts
from tests.comparing import assert_same_rows
from tests.rows import at, make_delivery, make_feed, make_log_from_columns


def run_report(name, data_dir, log_df=None, feed=None):
    for table, df in {"prompt_logs": log_df, "prompt_feed": feed}.items():
        if df is not None:
            df.write.parquet(f"{data_dir}/{table}.parquet")
            spark = df.sparkSession
    return discover_queries()[name](spark, str(data_dir))


def make_four_prompt_log(spark):
    """Build a log with a median rating of 4 and engagement scores 2.63, 1.63, 1.43 and 2.23."""
    return make_log_from_columns(
        spark,
        user_id=["ann", "ann", "ann", "bo"],
        timestamp=[at(0), at(10), at(100), at(0)],
        prompt_version=["v1", "v1", "v2", "V2"],
        feedback_rating=[5.0, None, 2.0, 4.0],
        completion_status=["Success", "Error", "Success", "Success"],
        response_time=[1.0, 2.0, None, 9.0],
        user_segment=[None, "Pro", "Free", None],
        is_premium_user=[True, False, False, False],
    )


def test_variant_stats_averages_metrics_per_version(spark, tmp_path):
    assert_same_rows(
        run_report("variant_stats", tmp_path, make_four_prompt_log(spark)).collect(),
        [("v1", 2, 4.5, 0.5, 1.5, 2.13), ("v2", 1, 2.0, 1.0, None, 1.43)],
    )


def test_user_stats_aggregates_metrics_per_user(spark, tmp_path):
    assert_same_rows(
        run_report("user_stats", tmp_path, make_four_prompt_log(spark)).collect(),
        [
            ("ann", 3, 0.667, 3.667, 1.897, 1.667, "Pro", True, "Regular User"),
            ("bo", 1, 1.0, 4.0, 2.23, 1.0, None, False, "Casual User"),
        ],
    )


def test_ab_within_user_computes_paired_differences(spark, tmp_path):
    # The paired differences are 4 - 3 for Ann and 5 - 2 for Bo; Cy saw only one version.
    log_df = make_log_from_columns(
        spark,
        user_id=["ann", "ann", "ann", "bo", "bo", "cy"],
        prompt_version=["v1", "v1", "v2", "v1", "v2", "v2"],
        feedback_rating=[2.0, 4.0, 4.0, 2.0, 5.0, 1.0],
    )
    ratings_df = run_report("ab_within_user", tmp_path, log_df).filter(
        "metric = 'feedback_rating'"
    )
    assert_same_rows(
        ratings_df.collect(), [("feedback_rating", 2, 2.0, 1.0, 0.04, 3.96, True)]
    )


def test_success_change_decomposes_into_mix_and_rate_effects(spark, tmp_path):
    # The success rate falls from 3/4 to 1/2: code's share rises from 1/2 to 3/4 and its rate drops.
    log_df = make_log_from_columns(
        spark,
        timestamp=[at(0)] * 4 + [at(days=31)] * 4,
        prompt_type=["chat", "chat", "code", "code", "chat", "code", "code", "code"],
        completion_status=["Success"] * 3 + ["Error"] + ["Success"] * 2 + ["Error"] * 2,
    )
    assert_same_rows(
        run_report("success_change_attribution", tmp_path, log_df).collect(),
        [
            (date(2024, 4, 1), "chat", 0.5, 0.25, 1.0, 1.0, -0.25, 0.0),
            (date(2024, 4, 1), "code", 0.5, 0.75, 0.5, 1 / 3, 5 / 48, -5 / 48),
        ],
    )


def test_keyword_audit_detects_substring_only_matches(spark, tmp_path):
    log_df = make_log_from_columns(
        spark, prompt_text=["A Story!", "history", "history, a story", "storyline", ""]
    )
    assert_same_rows(
        run_report("keyword_flag_audit", tmp_path, log_df)
        .filter("keyword IN ('story', 'sql')")
        .collect(),
        [
            ("is_creative_request", "story", 4, 2, 0.5),
            ("has_code_keywords", "sql", 0, 0, None),
        ],
    )


def test_exits_after_failure_streaks(spark, tmp_path):
    # Two sessions: (failure, failure, success) and (success, failure).
    log_df = make_log_from_columns(
        spark,
        timestamp=[at(0), at(1), at(2), at(60), at(61)],
        completion_status=["Error", "Error", "Success", "Success", "Error"],
    )
    assert_same_rows(
        run_report("failure_streak_exits", tmp_path, log_df).collect(),
        [(0, 2, 1, 0.5, 0.0), (1, 2, 1, 0.5, 0.0), (2, 1, 0, 0.0, 1.0)],
    )


def test_feed_delay_profile_groups_deliveries_by_delay(spark, tmp_path):
    arrival_times = [at(1), at(120), at(120), at(-1)]
    feed_df = make_feed(
        spark, [make_delivery(n, received_at=ts) for n, ts in enumerate(arrival_times)]
    )
    assert_same_rows(
        run_report("feed_delay_profile", tmp_path, feed=feed_df).collect(),
        [
            ("within band", 1, 1, 1.0, 0.25, 0.25),
            ("within band", 120, 2, 1.0, 0.5, 0.75),
            ("before its timestamp", None, 1, 1.0, 0.25, None),
        ],
    )


def test_feed_drift_handles_unseen_category(spark, tmp_path):
    log_df = make_log_from_columns(spark, device_type=["web"] * 3)
    feed_df = make_feed(spark, [make_delivery(1, device_type=None)])
    web_psi = 5 / 8 * math.log(3.5)
    null_psi = 5 / 8 * math.log(6)
    assert_same_rows(
        run_report("feed_drift_check", tmp_path, log_df, feed_df)
        .filter("feature = 'device_type'")
        .collect(),
        [
            ("device_type", "web", 3, 0, 7 / 8, 1 / 4, web_psi, web_psi + null_psi),
            ("device_type", None, 0, 1, 1 / 8, 3 / 4, null_psi, web_psi + null_psi),
        ],
    )


def test_conversion_curve_accounts_for_censored_users(spark, tmp_path):
    # Of four users, one is censored on day 0, one converts on day 1 and one on day 3. Eve is excluded.
    log_df = make_log_from_columns(
        spark,
        user_id=["ann", "bo", "bo", "cy", "cy", "di", "di", "eve", "eve"],
        timestamp=[at(days=n) for n in (0, 0, 1, 0, 3, 0, 3, 0, 0)],
        is_premium_user=[False, False, True, False, True, False, False, False, True],
    )
    assert_same_rows(
        run_report("premium_conversion_curve", tmp_path, log_df).collect(),
        [("v1", 0, 4, 0, 1, 0.0), ("v1", 1, 3, 1, 0, 1 / 3), ("v1", 3, 2, 1, 1, 2 / 3)],
    )


def test_undefined_lift_has_null_confidence_interval(spark):
    log_df = make_log_from_columns(
        spark,
        user_id=["ann", "bo", "cy"],
        prompt_version=["v1", "v1", "v2"],
        feedback_rating=[-1.0, 1.0, 4.0],
    )
    lift = bootstrap_lifts(log_df).filter("metric = 'feedback_rating'").first()
    assert (lift.lift_pct, lift.ci_low, lift.ci_high) == (None, None, None)


def test_session_is_not_split_by_dst_transition(spark):
    events_df = spark.sql(
        "VALUES (1, TIMESTAMP '2024-03-10 01:55:00'), (1, TIMESTAMP '2024-03-10 03:05:00')"
    )
    (session,) = sessionize_events(events_df, "col1", "col2").collect()
    assert (session.event_count, session.session_duration_minutes) == (2, 10.0)
    assert session.session_start == events_df.first().col2


def test_correlations_handle_tied_ranks_and_skip_missing_values(spark, tmp_path):
    log_df = make_log_from_columns(
        spark,
        feedback_rating=[1.0, 2.0, 6.0],
        completion_status=["Error", "Success", "Success"],
        response_time=[3.0, 2.0, math.nan],
        prompt_text=["a", "a b", "a b c"],
    )
    tied_rank_corr = math.sqrt(3) / 2
    assert_same_rows(
        run_report("metric_correlations", tmp_path, log_df).collect(),
        [
            ("feedback_rating", "is_successful", 3, math.sqrt(3 / 7), tied_rank_corr),
            ("feedback_rating", "response_time", 2, -1.0, -1.0),
            ("feedback_rating", "sentiment_score", 3, None, None),
            ("feedback_rating", "word_count", 3, 5 / math.sqrt(28), 1.0),
            ("is_successful", "response_time", 2, -1.0, -1.0),
            ("is_successful", "sentiment_score", 3, None, None),
            ("is_successful", "word_count", 3, tied_rank_corr, tied_rank_corr),
            ("response_time", "sentiment_score", 2, None, None),
            ("response_time", "word_count", 2, -1.0, -1.0),
            ("sentiment_score", "word_count", 3, None, None),
        ],
    )


def test_equal_lengths_share_a_decile(spark, tmp_path):
    log_df = make_log_from_columns(
        spark,
        prompt_text=[None, "a", "b", "a b c"],
        completion_status=["Error", "Error", "Success", "Success"],
        feedback_rating=[1.0, None, 5.0, 2.0],
        response_time=[None, 1.0, 2.0, 4.0],
    )
    assert_same_rows(
        run_report("prompt_length_deciles", tmp_path, log_df).collect(),
        [
            (1, 0, 0, 1, 0.0, 1.0, None),
            (3, 1, 1, 2, 0.5, 3.5, 1.5),
            (8, 3, 3, 1, 1.0, 2.0, 4.0),
        ],
    )


def test_words_are_deduplicated_per_prompt_and_require_twenty_prompts(spark, tmp_path):
    log_df = make_log_from_columns(
        spark,
        prompt_text=["Go go, team"] * 20 + ["go home"] * 5,
        completion_status=["Error"] * 5 + ["Success"] * 20,
    )
    assert_same_rows(
        run_report("prompt_word_outcomes", tmp_path, log_df).collect(),
        [("go", 25, 0.2, 1.0, 4.0), ("team", 20, 0.25, 1.25, 4.0)],
    )


def test_quality_profile_distinguishes_missing_blank_and_padded_values(spark, tmp_path):
    log_df = make_log_from_columns(
        spark,
        user_id=[None, "", "\x1c", "ann ", "ann", "nan"],
        sentiment_score=[0.0, -0.0, math.nan, None, 1.0, 1.0],
    )
    profile = {
        row[0]: row[1:]
        for row in run_report("log_quality_profile", tmp_path, log_df).collect()
    }
    assert profile.pop("user_id") == (6, 1, 2, 1, 5)
    assert profile.pop("sentiment_score") == (6, 2, 0, 0, 2)
    assert profile.pop("error_description") == (6, 6, 0, 0, 0)
    assert profile.pop("prompt_id") == (6, 0, 0, 0, 6)
    assert list(profile.values()) == [(6, 0, 0, 0, 1)] * 11


def test_repeated_prompt_ids_distinguishes_exact_duplicates_from_conflicts(
    spark, tmp_path
):
    log_df = make_log_from_columns(
        spark,
        prompt_id=[1, 1, 2, 2, 2, 3, None, None],
        feedback_rating=[None, math.nan, 4.0, 4.0, None, 4.0, 4.0, 4.0],
        device_type=["web"] * 4 + ["Web"] * 4,
    )
    assert_same_rows(
        run_report("repeated_prompt_ids", tmp_path, log_df).collect(),
        [(1, 2, 1, ""), (2, 3, 2, "device_type,feedback_rating")],
    )
