"""Edge-case tests for data cleaning and per-prompt features."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from promptmill import Rules, build_dashboard
from promptmill.functions import clock
from promptmill.functions.numeric import round_scaled
from promptmill.functions.text import WHITESPACE, clean_label
from promptmill.operators import topics
from promptmill.operators.cleaning import clean_log
from promptmill.operators.features import add_time_features
from promptmill.plans.dashboard import enrich
from promptmill.schema import OPTIONAL_COLUMNS, MissingColumnsError
from promptmill.sources.tables import read_log, read_table
from tests.comparing import assert_same_rows
from tests.rows import at, column, make_log_from_rows, make_log_from_columns

PER_PROMPT_FEATURE_GROUPS = ("cleaning", "time", "text", "business")


def features(spark, rules=None, **columns):
    return enrich(
        make_log_from_columns(spark, **columns),
        PER_PROMPT_FEATURE_GROUPS,
        rules or Rules(),
    )


def test_rounding_matches_numpy(spark):
    rounded_df = spark.range(-5000, 5000).select(round_scaled(F.col("id") / 1000, 2))
    expected = np.round(np.arange(-5000, 5000) / 1000, 2)
    assert [value for (value,) in rounded_df.collect()] == expected.tolist()


def test_text_normalization_matches_python_string_methods(spark):
    rng = random.Random(0)
    alphabet = [*WHITESPACE, *" aZ?É😀" * 8, "\u200b", "\x00", "\x7f", "İ"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    texts += ["ΟΔΟΣ ΣΟΣ", "a" + " " * 200_000 + "b"]
    cleaned = [" ".join(text.lower().split()) for text in texts]
    result = features(spark, prompt_text=texts).withColumn(
        "tidy", clean_label("prompt_text")
    )
    assert len(WHITESPACE) == 29
    assert column(result, "prompt_text_clean") == cleaned
    assert column(result, "word_count") == [len(text.split()) for text in texts]
    assert column(result, "char_count") == list(map(len, cleaned))
    assert column(result, "tidy") == [text.strip() for text in texts]


def test_keywords_match_as_substrings_of_full_text(spark):
    texts = ["classic", "hıſtory", "How\n\tTO", "x " * 100_000 + "Python", None]
    result = features(spark, prompt_text=texts)
    assert column(result, "has_code_keywords") == [True, False, False, True, False]
    assert column(result, "is_creative_request") == [False, True, False, False, False]
    assert column(result, "is_help_request") == [False, False, True, False, False]


def test_custom_keywords_are_matched_literally(spark):
    rules = Rules(code_keywords=("C++", ".*"), help_keywords=())
    result = features(spark, rules, prompt_text=["help with c++", "anything"])
    assert column(result, "has_code_keywords") == [True, False]
    assert column(result, "is_help_request") == [False, False]


def test_missing_ratings_are_imputed_with_interpolated_median(spark):
    result = features(spark, feedback_rating=[1.0, 2.0, 4.0, 5.0, None, math.nan])
    assert column(result, "feedback_rating")[4:] == [3.0, 3.0]


def test_scores_are_null_when_all_ratings_are_missing(spark):
    row = features(spark, feedback_rating=[None, math.nan]).first()
    assert (row.feedback_rating, row.engagement_score) == (None, None)
    assert (row.is_high_rating, row.is_low_rating) == (0, 0)


def test_cleaning_is_idempotent(spark, odd):
    cleaned_df = clean_log(read_log(spark, odd))
    assert_same_rows(clean_log(cleaned_df).collect(), cleaned_df.collect())


def test_time_period_boundaries(spark):
    hours = [5, 6, 11, 12, 17, 18, 21, 22]
    times = [datetime(2024, 1, 6, hour, 59, 59) for hour in hours]
    result = add_time_features(make_log_from_columns(spark, timestamp=[*times, None]))
    periods = [
        "Night",
        *["Morning"] * 2,
        *["Afternoon"] * 2,
        *["Evening"] * 2,
        *["Late Night"] * 2,
    ]
    assert column(result, "time_period") == periods
    assert column(result, "is_business_hours") == [False] * 2 + [True] * 3 + [False] * 4
    assert column(result, "is_weekend") == [True] * 8 + [False]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_time_features_are_independent_of_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    skipped_in_samoa = datetime(2011, 12, 30, 12)
    ts_col = F.col("timestamp")
    times = [at(45), skipped_in_samoa, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    result = add_time_features(make_log_from_columns(spark, timestamp=times))
    assert column(result, "hour") == [2, 12, 23]
    assert column(result, "day_name") == ["Sunday", "Friday", "Wednesday"]
    assert column(result, "date")[1] == date(2011, 12, 30)
    assert (
        column(result.withColumn("t", clock.utc_to_ntz(clock.ntz_to_utc(ts_col))), "t")
        == times
    )


def test_rating_and_response_time_thresholds(spark):
    result = features(
        spark,
        feedback_rating=[2.0, 2.5, 3.5, 4.0, 4.0, 4.0],
        response_time=[3.0, 3.01, 10.0, 10.01, None, math.nan],
    )
    assert column(result, "is_high_rating") == [0, 0, 0, 1, 1, 1]
    assert column(result, "is_low_rating") == [1, 0, 0, 0, 0, 0]
    assert column(result, "is_fast_response") == [1, 0, 0, 0, 0, 0]
    assert column(result, "is_slow_response") == [0, 0, 0, 1, 0, 0]


def test_engagement_score_matches_numpy_on_rounding_ties(spark):
    cases = [
        (r / 2, s, w) for r in range(2, 11) for s in (0, 1) for w in (*range(42), 400)
    ]
    rating, success, word_count = map(np.array, zip(*cases, strict=True))
    result = features(
        spark,
        feedback_rating=rating.tolist(),
        completion_status=["Success" if value else "Error" for value in success],
        prompt_text=["w " * count for count in word_count],
    )
    expected = np.round(
        rating * 0.4 + success * 2 * 0.3 + np.minimum(word_count / 20, 2) * 0.3, 2
    )
    assert column(result, "engagement_score") == expected.tolist()


def test_null_premium_flag_fails_job(spark):
    with pytest.raises(PySparkException, match="is_premium_user"):
        features(spark, is_premium_user=[None]).collect()


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="user_id, sentiment_score"):
        build_dashboard(
            make_log_from_rows(spark, [{}]).drop(
                "user_id", "sentiment_score", "location"
            )
        )


def test_allows_missing_optional_columns_and_ignores_extra_columns(spark):
    log = (
        make_log_from_rows(spark, [{}])
        .drop(*OPTIONAL_COLUMNS)
        .withColumn("session_id", F.lit("theirs"))
    )
    dashboard = build_dashboard(log)
    assert len(dashboard.columns) == 50
    assert dashboard.first().session_id == "ann_session_1"


def test_id_columns_support_other_data_types(spark):
    log = make_log_from_rows(spark, [{}]).withColumns(
        {"user_id": F.lit(7), "prompt_id": F.lit("p-1")}
    )
    row = build_dashboard(log).first()
    assert (row.prompt_id, row.user_id, row.session_id) == ("p-1", 7, "7_session_1")


@pytest.mark.parametrize(
    ("stages", "complaint"),
    [
        (["cleaning", "business"], "'business' needs stage 'text'"),
        (["cleaning", "text", "sessions"], "'sessions' needs stage 'business'"),
        (["cleaning", "text", "versions"], "'versions' needs stage 'business'"),
        (["cleaning", "text", "business", "users"], "'users' needs stage 'sessions'"),
        (["cleaning", "weather"], "Unknown stage"),
    ],
)
def test_unknown_stage_or_missing_dependency_raises(spark, stages, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_dashboard(make_log_from_rows(spark, [{}]), stages)


def test_topic_tags_match_with_and_without_keyword_inlining(
    spark, odd, monkeypatch, either_way
):
    log = read_log(spark, odd)
    keywords = read_table(spark, odd, "topic_keywords")
    columns = ["prompt_id", "prompt_text", "topics", "topic_count"]
    inlined = topics.tag_topics(log, keywords).select(*columns).collect()
    monkeypatch.setattr(topics, "MAX_INLINED_KEYWORDS", 2)
    assert_same_rows(
        topics.tag_topics(log, keywords).select(*columns).collect(), inlined
    )
    assert "Zed,any,code" in {row.topics for row in inlined}
