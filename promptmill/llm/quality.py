"""Document quality classifier trained with co-training (Blum and Mitchell, 1998)."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import (
    Columns,
    to_binary_array,
    binary_to_numpy,
    map_batches,
    map_partitions,
)
from promptmill.llm.corpus import drop_documents, sample_labelled, select_texts
from promptmill.llm.logistic import Logistic, sigmoid
from promptmill.llm.quality_features import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    extract_content_features,
    extract_metadata_features,
)
from promptmill.scaling.scratch import materialize_as_parquet

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_FEATURE_DTYPE = "<f2"
_VIEW_PENALTY = 0.02
_CALIBRATION_PENALTY = 2.0
_CALIBRATION_FOLDS = 4
_LOSS_TOLERANCE = 1e-4

_FEATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "is_blank": pa.bool_(),
        **dict.fromkeys(_VIEW_WIDTHS, pa.binary()),
    }
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "teacher": pa.string(),
        "label": pa.int32(),
        "margin": pa.float64(),
        "digest": pa.binary(),
        **dict.fromkeys(_VIEW_WIDTHS, pa.binary()),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "content_score": pa.float64(),
        "metadata_score": pa.float64(),
        "score": pa.float64(),
        "keep": pa.bool_(),
        "digest": pa.binary(),
    }
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, with a quarter held out for calibration.
    In each of the ``exchanges`` rounds, each view scores the remaining documents and pseudo-labels
    the top ``pseudo_labels`` for the other view, among those with a predicted probability of at
    least ``confidence``. An update that increases a view's loss on the true labels is rejected, so
    a weak view cannot degrade the other.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 200
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their combined model and accepted pseudo-label counts."""

    views: Mapping[str, Logistic]
    combined: Logistic
    pseudo_labels_learnt: Mapping[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every document.

    Returns ``doc_id``, each view's probability of good quality, the combined ``score``, ``keep``
    (``score >= threshold``) and ``digest`` for each row. Null and blank texts score 0. A null or
    missing ``source`` or ``lang`` is its own category. Without labels, non-blank texts score 0.5.
    """
    features = materialize_as_parquet(extract_feature_views(docs), "quality-views")
    return score_views(features, co_train(features, labels, config), threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **options: object
) -> DataFrame:
    """Filter out the documents that :func:`score_quality` rejects."""
    return drop_documents(
        docs, score_quality(docs, labels, **options).filter(~F.col("keep"))
    )


def extract_feature_views(docs: DataFrame) -> DataFrame:
    """Extract both feature views (about 500 bytes per document) so the text is read only once."""
    metadata_cols = [
        (F.col(name) if name in docs.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("source", "lang")
    ]

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        texts, sources, languages = (
            batch[name].to_pylist() for name in ("text", "source", "lang")
        )
        views = extract_content_features(texts), extract_metadata_features(
            texts, sources, languages
        )
        row_offsets = np.arange(len(texts) + 1)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "is_blank": [not text or text.isspace() for text in texts],
            **{
                name: to_binary_array(view.astype(_FEATURE_DTYPE), row_offsets)
                for name, view in zip(_VIEW_WIDTHS, views)
            },
        }

    return map_batches(
        select_texts(docs, *metadata_cols), featurize_batch, _FEATURE_SCHEMA
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on materialized :func:`extract_feature_views` output, which each round scans again."""
    pool = features.filter(~F.col("is_blank")).drop("is_blank")
    sample = sample_labelled(pool, labels, "quality", config.max_labelled)
    # Split on the text digest so duplicates cannot leak between the training and calibration sets.
    is_calibration = F.pmod(F.xxhash64("digest"), F.lit(_CALIBRATION_FOLDS)) == 0
    sample = sample.withColumn("calibrates", is_calibration).toArrow().sort_by("doc_id")
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (sample.num_rows + 2)
    prior_logit = _logit(positive_rate)

    accepted = dict.fromkeys(_VIEW_WIDTHS, _EXAMPLE_SCHEMA.empty_table())
    views = {
        name: _fit_view(name, sample, accepted[name], prior_logit)
        for name in _VIEW_WIDTHS
    }
    used_digests = sample["digest"]
    for _ in range(config.exchanges):
        new_examples = _select_confident_examples(
            pool, views, used_digests, positive_rate, config
        )
        if not new_examples.num_rows:
            break
        used_digests = pa.chunked_array(
            used_digests.chunks + new_examples["digest"].chunks
        )
        for name in _VIEW_WIDTHS:
            examples = pa.concat_tables(
                [accepted[name], new_examples.filter(pc.field("teacher") != name)]
            )
            student = _fit_view(name, sample, examples, prior_logit)
            if (
                _brier_score(student, name, sample)
                <= _brier_score(views[name], name, sample) + _LOSS_TOLERANCE
            ):
                views[name], accepted[name] = student, examples

    held_out = sample.filter(pc.field("calibrates"))
    naive_bayes = Logistic(np.ones(len(views)), -prior_logit)
    combined = naive_bayes.refit(
        _view_logits(views, held_out),
        held_out["label"].to_numpy(),
        _CALIBRATION_PENALTY,
    )
    return QualityModel(
        views, combined, {name: rows.num_rows for name, rows in accepted.items()}
    )


def score_views(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score :func:`extract_feature_views` output. See :func:`score_quality` for the schema."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        logits = _view_logits(model.views, batch)
        probs = sigmoid(np.column_stack([logits, model.combined.logits(logits)]))
        probs[batch["is_blank"].to_numpy(zero_copy_only=False)] = 0
        columns = [
            batch["doc_id"],
            *probs.T,
            probs[:, -1] >= threshold,
            batch["digest"],
        ]
        return dict(zip(_SCORE_SCHEMA.names, columns))

    return map_batches(features, score_batch, _SCORE_SCHEMA)


def _fit_view(
    view: str, sample: pa.Table, pseudo_labelled: pa.Table, prior_logit: float
) -> Logistic:
    """Fit a view on true labels and pseudo-labels, then calibrate it on held-out true labels."""
    train_sets = sample.filter(~pc.field("calibrates")), pseudo_labelled
    uncalibrated = Logistic(np.zeros(_VIEW_WIDTHS[view]), prior_logit).refit(
        np.concatenate([_to_feature_matrix(table, view) for table in train_sets]),
        np.concatenate([table["label"].to_numpy() for table in train_sets]),
        _VIEW_PENALTY,
    )
    held_out = sample.filter(pc.field("calibrates"))
    calibrator = Logistic(np.ones(1)).refit(
        uncalibrated.logits(_to_feature_matrix(held_out, view)),
        held_out["label"].to_numpy(),
        _CALIBRATION_PENALTY,
    )
    (slope,) = calibrator.weights
    return Logistic(
        slope * uncalibrated.weights,
        slope * uncalibrated.intercept + calibrator.intercept,
    )


def _brier_score(model: Logistic, view: str, sample: pa.Table) -> float:
    """Return the mean squared error of the predicted probabilities on the labelled sample."""
    probs = sigmoid(model.logits(_to_feature_matrix(sample, view)))
    return float(np.square(probs - sample["label"].to_numpy()).mean())


def _select_confident_examples(
    pool: DataFrame,
    views: Mapping[str, Logistic],
    used_digests: pa.ChunkedArray,
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident predictions in ``pool``, preserving the class balance."""
    quotas = {
        (teacher, label): math.ceil(config.pseudo_labels * fraction)
        for teacher in views
        for label, fraction in enumerate([1 - positive_rate, positive_rate])
    }
    min_margin = _logit(config.confidence)
    sort_keys = [("margin", "descending"), ("digest", "ascending")]

    def select_partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = dict.fromkeys(quotas, _EXAMPLE_SCHEMA.empty_table())
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(batch["digest"], used_digests)))
            logits = dict(zip(views, _view_logits(views, batch).T))
            for (teacher, label), quota in quotas.items():
                margins = logits[teacher] if label else -logits[teacher]
                confident_rows = np.flatnonzero(margins >= min_margin)
                label_cols = [
                    [teacher] * len(confident_rows),
                    [label] * len(confident_rows),
                    margins[confident_rows],
                ]
                doc_cols = batch.select(["digest", *views]).take(confident_rows).columns
                batch_examples = pa.table(
                    [*label_cols, *doc_cols], schema=_EXAMPLE_SCHEMA
                )
                merged = pa.concat_tables([top_k[teacher, label], batch_examples])
                top_k[teacher, label] = merged.take(
                    pc.sort_indices(merged, sort_keys)[:quota]
                )
        return (
            dict(zip(_EXAMPLE_SCHEMA.names, table.columns)) for table in top_k.values()
        )

    candidates = materialize_as_parquet(
        map_partitions(pool, select_partition_top_k, _EXAMPLE_SCHEMA), "pseudo-labels"
    )
    top_k_dfs = [
        candidates.filter((F.col("teacher") == teacher) & (F.col("label") == label))
        .orderBy(F.desc("margin"), "digest")
        .limit(quota)
        for (teacher, label), quota in quotas.items()
    ]
    return (
        reduce(DataFrame.union, top_k_dfs)
        .toArrow()
        .cast(_EXAMPLE_SCHEMA)
        .sort_by(sort_keys)
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return (
        binary_to_numpy(rows[view], _FEATURE_DTYPE)
        .reshape(-1, _VIEW_WIDTHS[view])
        .astype(float)
    )


def _view_logits(
    views: Mapping[str, Logistic], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [model.logits(_to_feature_matrix(rows, name)) for name, model in views.items()]
    )


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))
