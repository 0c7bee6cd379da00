"""Tests for the models, checked against held-out prompts or reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promptmill.models import outcome_chain, prompt_types, queries
from promptmill.models.failure_risk import FailureRiskModel
from promptmill.models.prompt_types import predict_types
from promptmill.models.queries import TRAINING_CUTOFF
from promptmill.models.rating_fill import predict_ratings
from promptmill.models.themes import discover_themes
from promptmill.models.training import fit_k_means, sent_before
from promptmill.models.user_clusters import BEHAVIOUR_COLUMNS, cluster_users
from promptmill.models.user_return import predict_returns
from promptmill.scaling.skew import salted_join
from promptmill.sources.tables import read_log
from tests.comparing import assert_same_rows
from tests.rows import at, column, make_log_from_rows, make_log_from_columns


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_failure_risk_meets_holdout_auc_and_is_calibrated(spark, tables):
    scored = queries.failure_risk_model(spark, tables).toPandas()
    assert compute_roc_auc(scored.has_error, scored.failure_probability) >= 0.62
    assert scored.failure_probability.mean() == pytest.approx(
        scored.has_error.mean(), abs=0.03
    )


def test_saved_failure_model_scores_unseen_prompts_without_outcome_columns(
    spark, odd, tmp_path
):
    model = FailureRiskModel.train(read_log(spark, odd))
    model.save(spark, tmp_path / "model")
    prompts = make_log_from_columns(
        spark, prompt_text=[None, "new"], device_type=[None, "fridge"]
    ).drop(
        "completion_status",
        "error_description",
        "feedback_rating",
        "response_time",
        "user_id",
    )
    risks = column(model.score(prompts), "failure_probability")
    loaded = FailureRiskModel.load(spark, tmp_path / "model")
    assert column(loaded.score(prompts), "failure_probability") == risks
    assert all(0 < risk < 1 for risk in risks)


def test_failure_probability_is_zero_when_trained_without_failures(spark):
    log = make_log_from_rows(spark, [{}, {}])
    assert FailureRiskModel.train(log).score(log).first().failure_probability == 0


def test_rating_imputation_beats_median_baseline(spark, tables):
    result = queries.rating_imputation_model(spark, tables).toPandas()
    train, test = (result[result.row_role == role] for role in ("train", "test"))
    predictions = (test.predicted_rating, train.given_rating.median())
    rmses = [
        np.sqrt(((test.given_rating - prediction) ** 2).mean())
        for prediction in predictions
    ]
    assert rmses[0] <= 0.85 * rmses[1]
    assert result.predicted_rating.between(1, 5).all()
    assert result.filled_rating.equals(
        result.given_rating.fillna(result.predicted_rating)
    )


def test_ratings_after_cutoff_do_not_leak_into_predictions(spark, odd):
    log = read_log(spark, odd)
    masked_rating = F.when(
        sent_before(TRAINING_CUTOFF), F.col("feedback_rating")
    ).otherwise(1.0)
    predictions = [
        predict_ratings(df, TRAINING_CUTOFF)
        .select("prompt_id", "predicted_rating")
        .collect()
        for df in (log, log.withColumn("feedback_rating", masked_rating))
    ]
    assert_same_rows(*predictions)


def test_return_model_ranks_returning_users_higher(spark, tables):
    log = pd.read_parquet(f"{tables}/prompt_logs.parquet").dropna(
        subset=["user_id", "timestamp"]
    )
    history = log[log.timestamp < TRAINING_CUTOFF].groupby("user_id").timestamp
    label_window = log[
        log.timestamp.between(
            TRAINING_CUTOFF, TRAINING_CUTOFF + timedelta(days=30), inclusive="left"
        )
    ]
    result = queries.user_return_model(spark, tables).toPandas().set_index("user_id")
    assert result.past_prompts.to_dict() == history.size().to_dict()
    assert result.last_seen.to_dict() == history.max().to_dict()
    assert (result.returned == result.index.isin(label_window.user_id)).all()
    assert compute_roc_auc(result.returned, result.return_probability) >= 0.78


def test_prompts_after_cutoff_do_not_leak_into_return_probability(spark, odd):
    log = read_log(spark, odd)
    probabilities = [
        column(predict_returns(df, TRAINING_CUTOFF), "return_probability", "user_id")
        for df in (log, log.where(sent_before(TRAINING_CUTOFF)))
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_prompt_type_classifier_meets_accuracy_threshold(spark, tables):
    result = queries.prompt_type_classifier(spark, tables).toPandas()
    labelled = result.dropna(subset="prompt_type")
    assert result.predicted_type.notna().all()
    assert (labelled.predicted_type == labelled.prompt_type).mean() >= 0.75


def test_predicted_type_depends_only_on_normalized_text(spark):
    train_df = make_log_from_columns(
        spark, prompt_text=["fix my loop", "a poem"], prompt_type=["Code", "art "]
    )
    prompts = make_log_from_columns(
        spark, prompt_text=["  FIX\nmy Loop", "one Poem", None]
    )
    predicted = column(predict_types(train_df, prompts), "predicted_type")
    assert predicted[:2] == ["Code", "art "]
    assert predicted[2] in ("Code", "art ")
    assert set(
        column(predict_types(train_df.where("false"), prompts), "predicted_type")
    ) == {None}


def test_classifier_supports_high_cardinality_labels(spark):
    train_df = spark.range(20_000).selectExpr(
        "'word' || id prompt_text", "string(id) prompt_type"
    )
    correct_df = predict_types(train_df, train_df).where("predicted_type = prompt_type")
    assert correct_df.count() == 20_000


def test_frequent_terms_are_not_shuffled_when_model_is_large(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_terms = set()

    def salted_join_spy(df, lookup_df, join_keys, *args, **kwargs):
        if join_keys == ["term"]:
            shuffled_terms.update(column(df, "term", "term"))
        return salted_join(df, lookup_df, join_keys, *args, **kwargs)

    monkeypatch.setattr(prompt_types, "salted_join", salted_join_spy)
    texts = [*["fix it"] * 3, *["draw it"] * 4, "it loop", "it moon"]
    labels = [*["code"] * 3, *["art"] * 4, "code", "art"]
    train_df = make_log_from_columns(spark, prompt_text=texts, prompt_type=labels)
    prompts = make_log_from_columns(
        spark, prompt_text=["fix it", "a loop", "draw it loop", "fix it moon"]
    )
    for options, rare_terms in [
        ({}, set()),
        ({"broadcast_rows": 12}, {"loop", "moon"}),
    ]:
        predicted = column(
            predict_types(train_df, prompts, **options), "predicted_type"
        )
        assert predicted == ["code", "code", "art", "code"]
        assert shuffled_terms & {"fix", "draw", "it", "loop", "moon"} == rare_terms


def test_user_clusters_converge_with_low_inertia(spark, tables):
    users = queries.user_behavior_clusters(spark, tables).toPandas()
    features = users[list(BEHAVIOUR_COLUMNS)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(users.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.cluster_id).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.55 * (points**2).to_numpy().sum()


def test_users_with_identical_features_share_a_cluster(spark):
    log = make_log_from_columns(
        spark, user_id=["a", "b", "c", "c"], feedback_rating=[None] * 4
    )
    a, b, c = column(cluster_users(log), "cluster_id", "user_id")
    assert a == b != c


@pytest.mark.parametrize("block", [512, 1])
def test_session_outcomes_for_markov_chain_with_self_loop(spark, block):
    # Transitions from "chat": 10% to "chat", 10% to a failed prompt with a null type, 80% to session end.
    single_prompt_sessions = [{"user_id": f"u{n}"} for n in range(8)]
    failure = {"timestamp": at(2), "prompt_type": None, "completion_status": None}
    log = make_log_from_rows(
        spark,
        [
            *single_prompt_sessions,
            {},
            {"timestamp": at(1)},
            failure,
            {"timestamp": None},
        ],
    )
    expected = [("chat", 1, 10, 1 / 9, 2 / 9), ("(unknown)", 0, 1, 1.0, 0.0)]
    assert_same_rows(
        outcome_chain.predict_session_outcomes(log, states_per_block=block).collect(),
        expected,
    )


def test_long_session_with_many_states_matches_direct_linear_solve(spark):
    rng = random.Random(0)
    walk = [*range(401), *(rng.randrange(401) for _ in range(4599))]
    log = make_log_from_columns(
        spark, prompt_type=[str(n) for n in walk], timestamp=[*map(at, range(5000))]
    )
    transition_counts = np.zeros((401, 401))
    np.add.at(transition_counts, (walk[:-1], walk[1:]), 1)
    transition_probs = transition_counts / np.bincount(walk)[:, None]
    remaining_prompts = np.linalg.solve(
        np.eye(401) - transition_probs, transition_probs.sum(axis=1)
    )
    expected = [
        (str(n), 1, walk.count(n), 0.0, remaining_prompts[n]) for n in range(401)
    ]
    assert_same_rows(
        outcome_chain.predict_session_outcomes(log, states_per_block=150).collect(),
        expected,
    )


def test_session_outcomes_match_fixed_point_iteration(spark, odd, either_way):
    log = pd.read_parquet(f"{odd}/prompt_logs.parquet").dropna(
        subset=["user_id", "timestamp"]
    )
    success = (log.completion_status == "Success").astype(int)
    log["state"] = list(zip(log.prompt_type.fillna("(unknown)"), success, strict=True))
    log = log.sort_values(["user_id", "timestamp", "prompt_id", "state"])
    next_prompt = log.groupby("user_id")[["timestamp", "state"]].shift(-1)
    same_session = next_prompt.timestamp - log.timestamp <= timedelta(minutes=30)
    state_counts = Counter(log.state)
    transition_counts = Counter(
        zip(log.state, next_prompt.state.where(same_session, None), strict=True)
    )
    fail_prob, remaining = Counter(), Counter()
    for _ in range(3000):
        next_fail_prob = Counter()
        next_remaining = Counter()
        for (state, target), count in transition_counts.items():
            next_fail_prob[state] += (
                count
                / state_counts[state]
                * (fail_prob[target] if target else 1 - state[1])
            )
            next_remaining[state] += (
                count / state_counts[state] * (1 + remaining[target] if target else 0)
            )
        fail_prob, remaining = next_fail_prob, next_remaining
    expected = [
        (*state, count, fail_prob[state], remaining[state])
        for state, count in state_counts.items()
    ]
    assert_same_rows(queries.session_outcome_chain(spark, odd).collect(), expected)


@pytest.mark.parametrize("source", ["tables", "odd"])
def test_adjusted_ratings_match_alternating_least_squares(
    spark, request, either_way, source
):
    data_dir = request.getfixturevalue(source)
    log = pd.read_parquet(f"{data_dir}/prompt_logs.parquet").dropna(
        subset=["user_id", "prompt_text"]
    )
    log["text"] = [" ".join(text.lower().split()) for text in log.prompt_text]
    log = log[log.feedback_rating.between(1, 5) & (log.text != "")]
    (user_idx, _), (text_idx, unique_texts) = pd.factorize(log.user_id), pd.factorize(
        log.text
    )
    ratings = log.feedback_rating.to_numpy()
    counts = np.bincount(text_idx)
    centred = ratings - ratings.mean()
    text_effects = np.zeros(len(unique_texts))
    for _ in range(2000):
        user_effects = np.bincount(user_idx, centred - text_effects[text_idx]) / (
            np.bincount(user_idx) + 5
        )
        text_effects = np.bincount(text_idx, centred - user_effects[user_idx]) / (
            counts + 5
        )
    raw_means = np.bincount(text_idx, ratings) / counts
    adjusted_means = ratings.mean() + text_effects
    text_stats = zip(
        unique_texts, counts.tolist(), raw_means, adjusted_means, strict=True
    )
    expected = [row for row in text_stats if row[1] >= 5]
    assert_same_rows(
        queries.rater_adjusted_prompt_ratings(spark, data_dir).collect(), expected
    )


def test_discovers_themes_in_synthetic_corpus(spark):
    rng = random.Random(0)
    cooking = "soup oven spice dough sauce".split()
    travel = "hotel train visa ferry guide".split()
    vocabularies = [cooking] * 70 + [travel] * 50
    texts = [f"the {' '.join(rng.sample(words, 2))} please" for words in vocabularies]
    log = make_log_from_columns(spark, prompt_text=[*texts, None, "?"])
    result = discover_themes(log, themes=2).orderBy("theme_id").collect()
    assert [(theme.theme_id, theme.prompts) for theme in result] == [
        (None, 2),
        (1, 70),
        (2, 50),
    ]
    assert [set(theme.typical_words.split(", ")) for theme in result[1:]] == [
        {*cooking},
        {*travel},
    ]
    assert result[1].unflagged_share == 1 > result[2].unflagged_share


def test_discovers_ten_themes_despite_rare_word_noise(spark):
    rng = random.Random(0)
    vocabularies = [
        [f"{prefix}oo{suffix}" for suffix in "abcdef"] for prefix in "klmnopqrst"
    ]
    rare_words = ("".join(rng.choices("uvwxyz", k=9)) for _ in range(2000))
    texts = [
        " ".join(["the", *rng.sample(words, 3), next(rare_words)])
        for words in vocabularies * 200
    ]
    result = discover_themes(make_log_from_columns(spark, prompt_text=texts)).collect()
    assert (
        sorted(sorted(theme.typical_words.split(", ")) for theme in result)
        == vocabularies
    )
    assert {theme.prompts for theme in result} == {200}


def test_theme_clustering_bounds_partition_size(spark, monkeypatch):
    partition_sizes = []

    def fit_k_means_spy(points, *args):
        partition_sizes.extend(
            column(points.groupBy(F.spark_partition_id()).count(), "count", "count")
        )
        return fit_k_means(points, *args)

    monkeypatch.setattr("promptmill.models.themes.fit_k_means", fit_k_means_spy)
    monkeypatch.setattr(
        "promptmill.models.themes._PROMPTS_PER_TASK", 200, raising=False
    )
    log = make_log_from_columns(
        spark, prompt_text=["red fox"] * 900 + ["blue sea"] * 300
    ).coalesce(1)
    result = {
        theme.typical_words: theme.prompts
        for theme in discover_themes(log, 2).collect()
    }
    assert result == {"fox, red": 900, "blue, sea": 300}
    assert sum(partition_sizes) == 1200
    assert max(partition_sizes) < 300


def test_each_prompt_is_assigned_to_one_theme(spark, tables):
    themes = queries.prompt_topic_discovery(spark, tables).toPandas()
    assert themes.prompts.sum() == read_log(spark, tables).count()
    assert themes.theme_id.nunique() == 10
    assert themes.prompt_share.max() < 0.3
