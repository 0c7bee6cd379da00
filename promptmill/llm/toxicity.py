"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

import re
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, map_batches
from promptmill.llm.clause_grammar import build_clause_grammar
from promptmill.llm.corpus import sample_labelled, select_texts
from promptmill.llm.logistic import Logistic
from promptmill.llm.toxic_lexicon import (
    COMMON_INSULTS,
    FUNCTION_WORDS,
    VIOLENT_VERBS,
    LexiconMatcher,
    fold_case,
    learn_insult_lexicon,
)
from promptmill.scaling.scratch import materialize_as_parquet

_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]+")
_TOKEN_PATTERN = re.compile(r"""[^\W_]+(['’]t\b)?|["“”„«»]""")
_CALIBRATION_PENALTY = 0.2
_CHARS_PER_PASSAGE = 300

_CLAUSE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()}
)
_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_chars": pa.int64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon and a calibration model that maps clause weights to a probability.

    With the untrained defaults, one direct insult makes a text toxic, but a negated or reported
    one does not.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    calibration: Logistic = field(
        default_factory=lambda: Logistic(np.array([8.0, 1.0, 1.0]), -3.0)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_entries: int = 20_000,
) -> ToxicityModel:
    """Fit the insult lexicon and calibration on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` labelled documents are used, and the lexicon is selected from their
    top ``max_entries`` candidates. Null labels are ignored. Without labels, the result is the
    untrained model.
    """
    sample = sample_labelled(
        select_texts(docs).drop("digest"), labels, "toxic", max_labelled
    )
    sample = materialize_as_parquet(sample, "toxicity-sample")
    insults = learn_insult_lexicon(sample, max_entries)
    training_data = (
        match_clauses(sample, insults)
        .join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
        .select("doc_id", "label", *_calibration_features())
        .toArrow()
        .sort_by("doc_id")
    )
    _, targets, *features = (column.to_numpy() for column in training_data.columns)
    default_calibration = ToxicityModel().calibration
    calibration = default_calibration.refit(
        np.column_stack(features), targets, _CALIBRATION_PENALTY
    )
    return ToxicityModel(insults, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for each row.

    The score depends only on the text. Null and empty texts score the same as texts with no match.
    """
    weights = model.calibration.weights.tolist()
    logit = sum(
        (w * x for w, x in zip(weights, _calibration_features())),
        F.lit(model.calibration.intercept),
    )
    score = (1 / (1 + F.exp(-logit))).alias("score")
    return match_clauses(docs, model.insults).select("doc_id", score, "clauses")


def match_clauses(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the matched ``clauses`` (start, end, weight) per row."""
    matcher = ClauseMatcher(insults)

    def match_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        clauses = [matcher.match(text) for text in texts]
        return {
            "doc_id": batch["doc_id"],
            "n_chars": list(map(len, texts)),
            "clauses": clauses,
        }

    return map_batches(select_texts(docs).drop("digest"), match_batch, _MATCH_SCHEMA)


class ClauseMatcher:
    """Runs the grammar only on clauses with an insult or violent verb, as no others can match."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = build_clause_grammar()
        self._kinds = {
            w: kind for kind, words in FUNCTION_WORDS.items() for w in words.split()
        }
        self._heads = {
            e: ("insult", w) for e, w in insults.items() if e not in self._kinds
        }
        self._heads.update(dict.fromkeys(VIOLENT_VERBS, ("violence", 1.0)))
        self._finder = LexiconMatcher(self._heads)

    def match(self, text: str) -> list[tuple[int, int, float]]:
        """Return (start, end, weight) for each matching clause, with offsets in code points."""
        folded_text = fold_case(text)
        heads_by_offset = {}
        for start, entry in self._finder.find(folded_text):
            heads_by_offset[start] = max(
                self._heads[entry], heads_by_offset.get(start, ())
            )
        if not heads_by_offset:
            return []
        boundaries = [
            0,
            *(
                delimiter.end()
                for delimiter in _CLAUSE_END_PATTERN.finditer(folded_text)
            ),
            len(folded_text),
        ]
        matches = []
        for clause_index in sorted(
            {bisect_right(boundaries, start) for start in heads_by_offset}
        ):
            start, end = boundaries[clause_index - 1 : clause_index + 1]
            tokens = _TOKEN_PATTERN.finditer(folded_text, start, end)
            tagged_tokens = (
                heads_by_offset.get(token.start()) or (self._kind(token), 0.0)
                for token in tokens
            )
            if weight := self._grammar.score(tagged_tokens):
                matches.append((start, end, weight))
        return matches

    def _kind(self, token: re.Match) -> str:
        return "negator" if token[1] else self._kinds.get(token[0], "word")


def _calibration_features() -> list[Column]:
    """Return the maximum clause weight (capped at 1), log total weight and log weight density."""
    weights = F.col("clauses.weight")
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return [
        F.least(F.coalesce(F.array_max(weights), F.lit(0.0)), F.lit(1.0)).alias(
            "strongest"
        ),
        F.log1p(total).alias("amount"),
        F.log1p(total / (1 + F.col("n_chars") / _CHARS_PER_PASSAGE)).alias("density"),
    ]
