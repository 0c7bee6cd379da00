"""End-to-end tests of the dashboard export on 16 synthetic prompts, against hand-computed values."""

from datetime import date

import pytest

from promptmill import export_dashboard
from promptmill.schema import DASHBOARD_COLUMNS
from tests.comparing import assert_same_rows
from tests.rows import EXAMPLE_CSV_PATH, column

T, F = True, False

EXPECTED_CONTEXT_FEATURES = [
    (1, "u1_session_1", "Power User", 4, "Morning", F),
    (2, "u1_session_1", "Power User", 4, "Morning", T),
    (3, "u1_session_1", "Power User", 4, "Morning", T),
    (4, "u1_session_1", "Power User", 4, "Morning", T),
    (5, "u1_session_1", "Power User", 4, "Morning", T),
    (6, "u1_session_1", "Power User", 4, "Morning", T),
    (7, "u1_session_1", "Power User", 4, "Morning", T),
    (8, "u1_session_2", "Power User", 4, "Morning", T),
    (9, "u1_session_2", "Power User", 4, "Morning", T),
    (10, "u1_session_2", "Power User", 4, "Morning", T),
    (11, "u2_session_1", "Regular User", 5, "Late Night", F),
    (12, "u2_session_1", "Regular User", 5, "Late Night", F),
    (13, "u2_session_1", "Regular User", 6, "Night", F),
    (14, "u2_session_1", "Regular User", 6, "Night", F),
    (15, "u3_session_1", "Casual User", 3, "Afternoon", T),
    (16, "u3_session_2", "Casual User", 0, "Evening", F),
]
EXPECTED_TEXT_FEATURES = [
    (1, 4, 17, 1, T, T, T),
    (2, 2, 15, 0, F, T, T),
    (3, 0, 0, 0, F, F, F),
    (4, 1, 7, 0, T, F, F),
    (5, 3, 20, 3, F, F, F),
    (6, 3, 14, 0, T, T, F),
    (7, 0, 0, 0, F, F, F),
    (8, 3, 11, 0, F, F, T),
    (9, 2, 10, 0, F, F, F),
    (10, 1, 9, 0, T, F, F),
    (11, 1, 5, 0, F, F, F),
    (12, 3, 14, 0, F, T, F),
    (13, 3, 17, 0, T, F, T),
    (14, 2, 5, 0, F, F, F),
    (15, 1, 9, 1, F, T, F),
    (16, 1, 3, 0, F, F, F),
]
EXPECTED_OUTCOME_FEATURES = [
    (1, 5.0, 1, 1, "Positive", 2.66),
    (2, 4.0, 1, 0, "Neutral", 2.23),
    (3, 3.5, 0, 0, "Negative", 1.4),
    (4, 3.0, 1, 0, "Neutral", 1.82),
    (5, 2.0, 0, 0, "Negative", 0.85),
    (6, 4.0, 1, 1, "Positive", 2.24),
    (7, 1.0, 0, 0, "Neutral", 0.4),
    (8, 5.0, 1, 1, "Positive", 2.64),
    (9, 3.0, 1, 0, "Neutral", 1.83),
    (10, 4.0, 0, 0, "Neutral", 1.62),
    (11, 2.0, 0, 0, "Negative", 0.82),
    (12, 5.0, 1, 1, "Positive", 2.64),
    (13, 3.5, 1, 0, "Positive", 2.04),
    (14, 4.0, 1, 1, "Neutral", 2.23),
    (15, 3.0, 1, 0, "Neutral", 1.82),
    (16, 1.0, 0, 0, "Negative", 0.42),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    return export_dashboard(
        spark, str(EXAMPLE_CSV_PATH), str(tmp_path_factory.mktemp("export"))
    )


def distinct(result, column_names):
    return result.rows.select(*column_names.split()).distinct().collect()


def test_columns(result):
    assert tuple(result.rows.columns) == DASHBOARD_COLUMNS
    assert len(DASHBOARD_COLUMNS) == 53


def test_user_and_time_context(result):
    column_names = (
        "prompt_id session_id user_type day_of_week time_period is_business_hours"
    )
    assert_same_rows(distinct(result, column_names), EXPECTED_CONTEXT_FEATURES)


def test_text_features(result):
    column_names = "prompt_id word_count char_count question_count"
    intent_columns = "has_code_keywords is_help_request is_creative_request"
    assert_same_rows(
        distinct(result, f"{column_names} {intent_columns}"), EXPECTED_TEXT_FEATURES
    )


def test_outcome_features(result):
    column_names = (
        "prompt_id feedback_rating is_successful is_fast_response sentiment_category"
    )
    assert_same_rows(
        distinct(result, f"{column_names} engagement_score"), EXPECTED_OUTCOME_FEATURES
    )


def test_session_metrics(result):
    column_names = "session_id prompts_in_session session_duration_minutes session_type avg_session_rating"
    expected = [
        ("u1_session_1", 7, 50.5, "Long Session", 3.214),
        ("u1_session_2", 3, 10.483, "Short Session", 4.0),
        ("u2_session_1", 4, 40.0, "Medium Session", 3.625),
        ("u3_session_1", 1, 0.0, "Single Query", 3.0),
        ("u3_session_2", 1, 0.0, "Single Query", 1.0),
    ]
    assert_same_rows(distinct(result, column_names), expected)


def test_lifts_are_computed_from_rounded_means(result):
    ab_test_rows = distinct(result, " ".join(DASHBOARD_COLUMNS[-7:]))
    assert ab_test_rows == [("V2 Wins", 2.875, 4.143, 44.104, 0.5, 0.857, 71.4)]


def test_fills_null_locations_and_rounds_response_times(result):
    assert column(result.rows, "location")[10:] == ["DE", "DE", "DE", "DE", "", ""]
    assert column(result.rows, "response_time")[11] == 1.235


def test_kpi_summary(result):
    assert result.kpis.first().asDict() == {
        "total_records": 16,
        "column_count": 53,
        "unique_users": 3,
        "first_date": date(2024, 1, 5),
        "last_date": date(2024, 3, 4),
        "v1_prompts": 8,
        "v2_prompts": 7,
        "winner": "V2 Wins",
        "success_rate": 0.625,
        "avg_rating": 3.3125,
        "high_rating_share": 0.4375,
        "power_user_share": 0.625,
        "premium_share": 0.75,
        "peak_hour": 9,
        "busiest_day": "Friday",
        "weekend_share": 0.25,
    }
