"""Check reports against hand-computed values for seven prompts spanning a Sunday and a Monday.

The median rating is 3, so the engagement scores are 0.83, 2.63, 1.83, 0.43, 1.23, 2.23 and 1.83.
There are three sessions: ann's first three prompts, ann's fourth prompt, and bo's two prompts.
"""

import math
from datetime import date

import pytest

from promptmill.catalog import discover_queries
from tests.comparing import assert_same_rows
from tests.rows import at, make_log_from_columns

SUNDAY = date(2024, 3, 10)
MONDAY = date(2024, 3, 11)
NEXT_DAY = at(days=1)
SUCCESS_METRICS_BY_VARIANT = (0.5, 0.667, 33.4)
EXPECTED_AB_TEST_RESULT = ("V2 Wins", 2.25, 4.0, 700 / 9, *SUCCESS_METRICS_BY_VARIANT)


def compute_confidence_interval(difference, std_error):
    return (
        difference,
        std_error,
        difference - 1.96 * std_error,
        difference + 1.96 * std_error,
    )


EXPECTED_REPORTS = {
    "daily_kpis": [
        (SUNDAY, 5, 2, 0.6, 3.4, 0.4, 4.4, 1.75, 0.6),
        (MONDAY, 2, 1, 0.5, 2.0, 0.0, 6.0, 1.13, 0.0),
    ],
    "failure_rate_anomalies": [
        (SUNDAY, 5, 0.4, None, None, False),
        (MONDAY, 2, 0.5, 0.4, 0.1 / math.sqrt(0.12), False),
    ],
    "rolling_active_users": [(SUNDAY, 2, 2, 2, 2, 1.0), (MONDAY, 1, 2, 2, 0, 0.5)],
    "cohort_retention": [
        (date(2024, 3, 4), 0, 2, 2, 1.0),
        (date(2024, 3, 4), 1, 2, 1, 0.5),
    ],
    "user_type_summary": [
        ("Regular User", False, 1, 0.5, 4, 2 / 3, 2, 0.5),
        ("Casual User", True, 1, 0.5, 2, 1 / 3, 1, 0.5),
    ],
    "user_type_migration": [
        (date(2024, 3, 1), "Inactive", "Regular User", 1, 0.5),
        (date(2024, 3, 1), "Inactive", "Casual User", 1, 0.5),
    ],
    "top_users_per_segment": [
        ("Free", 1, "ann", 3, 3.89),
        ("Free", 2, "bo", 2, 3.46),
        ("Pro", 1, "ann", 1, 1.83),
    ],
    "user_plan_history": [
        ("ann", 1, "Free", False, at(0), at(20), 2),
        ("ann", 2, "Pro", True, at(20), NEXT_DAY, 1),
        ("ann", 3, "Free", False, NEXT_DAY, None, 1),
        ("bo", 1, "Free", True, at(20), None, 2),
    ],
    "rating_distribution": [
        ("v1", 1.0, 1, 0, 0.25, 0.0),
        ("v1", 2.0, 1, 0, 0.25, 0.0),
        ("v1", 3.0, 2, 2, 0.5, 1.0),
        ("v2", 3.0, 1, 0, 1 / 3, 0.0),
        ("v2", 4.0, 1, 0, 1 / 3, 1.0),
        ("v2", 5.0, 1, 0, 1 / 3, 1.0),
    ],
    "rating_drivers": [
        ("Slow", "Negative", 0, 1, 1, 2.0, 0.0, 1.0),
        ("Fast", "Positive", 1, 2, 2, 4.5, 1.0, 0.0),
        ("Fast", "Neutral", 0, 1, 1, 3.0, 0.0, 0.0),
        ("Medium", "Neutral", 1, 2, 0, 3.0, 0.0, 0.0),
        ("Unknown", "Neutral", 0, 1, 1, 1.0, 0.0, 1.0),
    ],
    "error_breakdown": [
        ("Error", "boom", 2, 2, 2 / 3, at(0), at(20)),
        ("Timeout", "No Error", 1, 1, 1 / 3, NEXT_DAY, NEXT_DAY),
    ],
    "response_time_percentiles": [
        ("v1", "web", 3, 6.0, 10.8, 11.88, 0.0, 1 / 3),
        ("v2", "web", 3, 2.0, 2.8, 2.98, 1.0, 0.0),
    ],
    "request_intent_outcomes": [
        ("code", False, False, False, False, 2, 2.0, 0.5, 3.5, 1.73),
        ("chat", False, False, False, False, 3, 2.0, 2 / 3, 3.0, 1.63),
        ("chat", False, True, False, False, 1, 2.0, 1.0, 4.0, 2.23),
        (None, False, False, False, False, 1, 2.0, 0.0, 1.0, 0.43),
    ],
    "top_repeated_prompts": [
        (1, "fix it", 3, 1, 8 / 3, 1 / 3, 0.0, 1.0),
        (2, "thank you", 2, 1, 3.0, 1.0, 1.0, None),
        (3, "hello there", 1, 1, 3.0, 0.0, None, 0.0),
        (4, "help me", 1, 1, 4.0, 1.0, None, 1.0),
    ],
    "session_type_summary": [
        ("Short Session", 2, 2, 5, 20.0, 20.0, 41 / 12, 7 / 12),
        ("Single Query", 1, 1, 1, 0.0, 0.0, 1.0, 0.0),
    ],
    "session_gap_sensitivity": [
        (5, 6, 6, 1.0, 1, 0.0),
        (15, 4, 3, 1.5, 3, 5.0),
        *((gap, 3, 1, 2.0, 3, 40 / 3) for gap in (30, 60, 120)),
    ],
    "peak_concurrent_sessions": [(SUNDAY, 2, 2, at(20)), (MONDAY, 1, 1, NEXT_DAY)],
    "session_depth_funnel": [
        (1, 3, 3, 0.0, 1, 1),
        (2, 2, 2, 1.0, 1, 0),
        (3, 1, 1, 1.0, 1, 0),
    ],
    "retry_after_failure": [
        ("Error", 2, 0, 1, 1, 1, 600.0),
        ("Timeout", 1, 1, 0, 0, 0, None),
    ],
    "prompt_type_transitions": [
        *(
            ("(start)", first_type, 1, 1, 1 / 3)
            for first_type in ("code", "chat", "(unknown)")
        ),
        ("code", "code", 1, 1, 0.5),
        ("code", "chat", 1, 1, 0.5),
        ("chat", "chat", 1, 1, 1 / 3),
        ("chat", "(end)", 2, 2, 2 / 3),
        ("(unknown)", "(end)", 1, 1, 1.0),
    ],
    "ab_by_slice": [
        ("device_type", "web", 4, 3, *EXPECTED_AB_TEST_RESULT),
        ("location", "US", 4, 3, *EXPECTED_AB_TEST_RESULT),
        (
            "user_segment",
            "Free",
            3,
            3,
            "V2 Wins",
            2.0,
            4.0,
            100.0,
            0.333,
            0.667,
            334 / 3.33,
        ),
        (
            "user_segment",
            "Pro",
            1,
            0,
            "Mixed Results",
            3.0,
            None,
            None,
            1.0,
            None,
            None,
        ),
        ("prompt_type", "code", 1, 1, "V2 Wins", 2.0, 5.0, 150.0, 0.0, 1.0, math.inf),
        (
            "prompt_type",
            "chat",
            2,
            2,
            "Mixed Results",
            3.0,
            3.5,
            50 / 3,
            1.0,
            0.5,
            -50.0,
        ),
        ("prompt_type", None, 1, 0, "Mixed Results", 1.0, None, None, 0.0, None, None),
    ],
    "ab_cumulative_by_day": [
        (SUNDAY, 2, 3, "V2 Wins", 2.75, 4.0, 500 / 11, *SUCCESS_METRICS_BY_VARIANT),
        (MONDAY, 4, 3, *EXPECTED_AB_TEST_RESULT),
    ],
    "ab_imputation_sensitivity": [
        ("overall_median", *EXPECTED_AB_TEST_RESULT),
        ("version_median", "V2 Wins", 1.5, 4.0, 500 / 3, *SUCCESS_METRICS_BY_VARIANT),
        ("user_median", "V2 Wins", 2.0, 4.0, 100.0, *SUCCESS_METRICS_BY_VARIANT),
        ("ignore_missing", "V2 Wins", 1.5, 4.0, 500 / 3, *SUCCESS_METRICS_BY_VARIANT),
    ],
    "ab_assignment_audit": [(4, 3, 0, 0, 1, 1, 1, 1.0, False)],
    "ab_significance": [
        (
            "feedback_rating",
            3,
            3,
            2.0,
            4.0,
            *compute_confidence_interval(2.0, math.sqrt(2) / 3),
            True,
        ),
        (
            "response_time",
            2,
            3,
            8.0,
            2.0,
            *compute_confidence_interval(-6.0, 0.0),
            True,
        ),
        (
            "is_successful",
            3,
            3,
            1 / 3,
            2 / 3,
            *compute_confidence_interval(1 / 3, math.sqrt(2) / 9),
            True,
        ),
        (
            "engagement_score",
            3,
            3,
            1.03,
            2.03,
            *compute_confidence_interval(1.0, math.sqrt(2) / 5),
            True,
        ),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the seven prompts and collects its rows."""
    data_dir = tmp_path_factory.mktemp("two-days")
    prompt_texts = [
        "Fix it",
        "fix  IT",
        "thank you",
        "fix it",
        "hello there",
        "help me",
        "thank you",
    ]
    make_log_from_columns(
        spark,
        user_id=["ann", "ann", "ann", "ann", "bo", "bo", None],
        timestamp=[at(0), at(10), at(20), NEXT_DAY, at(20), at(40), NEXT_DAY],
        prompt_text=prompt_texts,
        completion_status=[
            "Error",
            "Success",
            "Success",
            "Timeout",
            "Error",
            "Success",
            "Success",
        ],
        error_description=["boom", None, None, None, "boom", None, None],
        feedback_rating=[2.0, 5.0, None, 1.0, 3.0, 4.0, math.nan],
        response_time=[12.0, 2.0, 4.0, None, 1.0, 3.0, 6.0],
        sentiment_score=[-0.5, 0.5, 0.1, None, -0.1, 0.5, 0.0],
        prompt_version=["v1", "v2", "v1", "v1", "v2", "v2", "v1"],
        prompt_type=["code", "code", "chat", None, "chat", "chat", "chat"],
        user_segment=["Free", "Free", "Pro", "Free", "Free", "Free", "Free"],
        is_premium_user=[False, False, True, False, True, True, False],
    ).write.parquet(f"{data_dir}/prompt_logs.parquet")
    return lambda name: discover_queries()[name](spark, str(data_dir)).collect()


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name), EXPECTED_REPORTS[name])


def test_heatmap_covers_every_hour_with_three_nonempty_cells(report):
    cells = report("usage_heatmap")
    assert_same_rows(
        [cell for cell in cells if cell.prompts],
        [
            (6, 1, "Sunday", "Night", True, False, 4, 2, 4 / 7, 0.5),
            (6, 2, "Sunday", "Night", True, False, 1, 1, 1 / 7, 1.0),
            (0, 1, "Monday", "Night", False, False, 2, 1, 2 / 7, 0.5),
        ],
    )
    assert [cell[6:] for cell in cells if not cell.prompts] == [(0, 0, 0.0, None)] * 165


def test_cube_distinguishes_missing_user_type_from_subtotal(report):
    kpis_by_segment_and_type = {
        (None, None): (7, 3, 4 / 7, 3.0, 11.01 / 7),
        ("Free", None): (6, 3, 0.5, 3.0, 1.53),
        (None, "Regular User"): (4, 1, 0.5, 2.75, 1.43),
        ("Free", "Regular User"): (3, 1, 1 / 3, 8 / 3, 3.89 / 3),
        **{
            (segment, "Casual User"): (2, 1, 0.5, 3.5, 1.73)
            for segment in (None, "Free")
        },
        **{(segment, ""): (1, 1, 1.0, 3.0, 1.83) for segment in (None, "Free")},
        **{
            ("Pro", user_type): (1, 1, 1.0, 3.0, 1.83)
            for user_type in (None, "Regular User")
        },
    }
    assert_same_rows(
        report("segment_kpi_cube"),
        [
            (*dimensions, device, location, *kpis)
            for dimensions, kpis in kpis_by_segment_and_type.items()
            for device in (None, "web")
            for location in (None, "US")
        ],
    )
