"""Tests for approximate aggregates and sampling, checked against exact results from pandas."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from promptmill import build_dashboard
from promptmill.plans.user_sample import draw_users, export_user_sample
from promptmill.reports import queries
from promptmill.reports.significance import bootstrap_lifts
from promptmill.sources.csv_export import CsvExport
from promptmill.sources.tables import read_log
from tests.comparing import assert_same_rows
from tests.rows import make_log_from_rows, make_log_from_columns


@pytest.fixture(params=["tables", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(folder):
    return pd.read_parquet(f"{folder}/prompt_logs.parquet")


def get_period_starts(timestamps, frequency):
    return timestamps.dt.to_period(frequency).dt.start_time.dt.date


def test_approx_user_counts_are_within_five_percent(spark, folder, log):
    log = log.dropna(subset=["user_id", "timestamp"])
    rows_by_period = {("total", log.timestamp.min().date()): log}
    for grain, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        periods = log.groupby(get_period_starts(log.timestamp, frequency))
        rows_by_period |= {(grain, start): rows for start, rows in periods}
    actual = queries.approx_active_users(spark, folder).collect()
    assert len(actual) == len(rows_by_period)
    for grain, start, prompt_count, estimate in actual:
        rows = rows_by_period[grain, start]
        assert prompt_count == len(rows)
        assert estimate == pytest.approx(rows.user_id.nunique(), rel=0.05)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder, log):
    log = log.dropna(subset=["timestamp", "response_time"])
    groups = log.groupby(
        [get_period_starts(log.timestamp, "W"), log.prompt_version.map(repr)]
    )
    actual = queries.approx_response_percentiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for week, version, response_count, *estimates in actual:
        times = groups.get_group((week, repr(version))).response_time
        assert response_count == len(times)
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            assert (
                (times < estimate).mean() - 0.005
                <= quantile
                <= (times <= estimate).mean() + 0.005
            )


def test_heavy_hitters_match_exact_counts(spark, folder, log):
    texts = (" ".join(text.lower().split()) for text in log.prompt_text.dropna())
    counts = Counter(("prompt", text) for text in texts if text)
    counts.update(("user", user) for user in log.user_id.dropna())
    expected = [
        (*item, count) for item, count in counts.items() if count >= 0.0025 * len(log)
    ]
    assert_same_rows(queries.approx_heavy_hitters(spark, folder).collect(), expected)


def test_bootstrap_intervals_match_user_level_resampling(spark, folder, log):
    log["feedback_rating"] = log.feedback_rating.fillna(log.feedback_rating.median())
    log["is_successful"] = log.completion_status == "Success"
    log = log[log.prompt_version.isin(["v1", "v2"])].dropna(subset="user_id")
    num_users = log.user_id.nunique()
    weights = np.random.default_rng(0).multinomial(
        num_users, [1 / num_users] * num_users, size=20_000
    )
    for row in queries.ab_bootstrap_interval(spark, folder).collect():
        per_user = log.groupby(["user_id", "prompt_version"])[row.metric]
        totals = per_user.sum().unstack(fill_value=0).to_numpy()
        counts = per_user.size().unstack(fill_value=0).to_numpy()
        means = (weights @ totals) / (weights @ counts)
        observed = totals.sum(0) / counts.sum(0)
        lifts = (means[:, 1] / means[:, 0] - 1) * 100
        assert row.users == num_users
        assert row.lift_pct == pytest.approx((observed[1] / observed[0] - 1) * 100)
        assert 0.005 < (lifts < row.ci_low).mean() < 0.06
        assert 0.94 < (lifts < row.ci_high).mean() < 0.995


def test_empty_arm_yields_null_lift_and_interval(spark):
    lifts_df = bootstrap_lifts(make_log_from_rows(spark, [{}]))
    assert [row[1:] for row in lifts_df.collect()] == [(1, None, None, None)] * 2


@pytest.mark.parametrize("draw", [bootstrap_lifts, draw_users])
def test_sampling_is_independent_of_input_order(spark, odd, draw):
    log = read_log(spark, odd)
    assert sorted(draw(log).collect()) == sorted(draw(log.repartition(5)).collect())


def test_stratified_sample_selects_ten_percent_of_each_user_type(
    spark, folder, log, either_way
):
    sample = draw_users(read_log(spark, folder)).toPandas().set_index("user_id")
    assert (
        sample.prompt_count.to_dict()
        == log.groupby("user_id").prompt_id.count().to_dict()
    )
    for _, users in sample.groupby("user_type"):
        assert users.in_sample.sum() == np.ceil(len(users) / 10)
        assert users.sample_weight.sum() == pytest.approx(len(users))
        assert (users.in_sample == (users.sample_weight > 0)).all()


def test_extract_matches_full_dashboard_rows_for_sampled_users(spark, tmp_path):
    log = make_log_from_columns(
        spark,
        user_id=[f"u{n // 2}" for n in range(40)],
        feedback_rating=[None if n % 2 else n / 8 for n in range(40)],
    )
    sampled_df = (
        export_user_sample(log, tmp_path)
        .where("in_sample")
        .select("user_id", "sample_weight")
    )
    extract = CsvExport(spark, tmp_path).read()
    expected = (
        build_dashboard(log)
        .join(sampled_df, "user_id")
        .select(*extract.columns)
        .collect()
    )
    assert len(expected) == 4
    assert_same_rows(extract.collect(), expected)
