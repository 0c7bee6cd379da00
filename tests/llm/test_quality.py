import numpy as np
import pytest
from pyspark.sql import functions as F

from promptmill.llm.logistic import Logistic, sigmoid
from promptmill.llm.quality import (
    CoTrainingConfig,
    co_train,
    extract_feature_views,
    drop_low_quality,
    score_quality,
    score_views,
)
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.sources.tables import read_table
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(seed):
    """Generate low-quality text by uppercasing prose and inserting exclamation marks."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    model = Logistic(np.array([-9.0, 9.0])).refit(features, labels, 0.01)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_content_view_learns_unseen_junk_from_metadata_pseudo_labels(spark):
    good_rows = [(generate_text(n, 60), "library") for n in range(150)]
    tabular_texts = [generate_text(n, 60).replace(" ", " | ") for n in range(300, 340)]
    junk_rows = [
        (text, "farm") for text in [*map(shouted, range(200, 260)), *tabular_texts[:30]]
    ]
    unknown_source_rows = [(text, "unknown") for text in tabular_texts[30:]]
    rows = [
        (n, *row) for n, row in enumerate(good_rows + junk_rows + unknown_source_rows)
    ]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, source string")
    labels = spark.createDataFrame(
        [(n, int(n < 150)) for n in range(90, 210)], LABELS_SCHEMA
    )
    views = materialize_as_parquet(extract_feature_views(docs), "views")

    def score_unknown_source(model):
        scored = score_views(
            views.filter(F.col("doc_id") >= len(good_rows + junk_rows)), model
        )
        return [row.content_score for row in scored.collect()]

    baseline, co_trained = (
        co_train(views, labels, CoTrainingConfig(exchanges=n)) for n in (0, 1)
    )
    assert (
        max(score_unknown_source(co_trained))
        < 0.5
        < min(score_unknown_source(baseline))
    )
    # The content view initially misclassifies the new junk, so its pseudo-labels must be rejected.
    assert (
        co_trained.pseudo_labels_learnt["metadata"]
        == 0
        < co_trained.pseudo_labels_learnt["content"]
    )
    without_new_junk = co_train(
        views.filter("doc_id < 210"), labels, CoTrainingConfig(exchanges=1)
    )
    assert without_new_junk.pseudo_labels_learnt == {"content": 90, "metadata": 90}


def test_classifier_is_accurate_on_held_out_documents(spark, tables):
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    scored = score_quality(docs, labels.filter("doc_id % 3 != 0"))
    rows = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(row.keep == row.quality for row in rows) >= 0.98 * len(rows)
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_drops_low_quality_and_blank_texts_from_edge_case_input(spark):
    good_rows = [(n, generate_text(n, 60)) for n in range(30)]
    good_rows += [
        (None, generate_text(40, 60)),
        (41, generate_text(41, 100_000)),
        *[(42, generate_text(42, 60))] * 2,
    ]
    bad_rows = [(n, shouted(n)) for n in range(50, 70)] + [
        (None, shouted(1)),
        (70, None),
        (71, " \n"),
    ]
    docs = spark.createDataFrame(good_rows + bad_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "string(null) AS lang"
    )
    docs = with_conflicting_columns(docs, "label", "keep", "content", "digest")
    labels = [(n, int(n < 30)) for n in [*range(25), *range(50, 65), 3, 70]]
    labels = spark.createDataFrame(
        [*labels, (None, 1), (26, None), (27, 0), (27, 1)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(
        docs, with_conflicting_columns(labels, "label", "text")
    )
    assert filtered_df.columns == docs.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        good_rows, key=str
    )


def test_keeps_all_non_blank_texts_without_labels(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    scored = score_quality(documents(spark, [shouted(1), None]), empty_labels).collect()
    assert sorted((row.doc_id, row.score, row.keep) for row in scored) == [
        (0, 0.5, 1),
        (1, 0, 0),
    ]
    assert score_quality(documents(spark, []), empty_labels).collect() == []
