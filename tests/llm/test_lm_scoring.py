import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from promptmill.llm.blocks import Blocks
from promptmill.llm.lm_scoring import (
    NGRAM_INTERPOLATION_WEIGHT,
    UNIGRAM_INTERPOLATION_WEIGHT,
    cross_entropy_difference,
)
from promptmill.llm.queries import target_likeness
from promptmill.sources.tables import read_table
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_loss(tokens, training_docs, corpus_counts, order):
    """Return cross-entropy in bits per token under an n-gram model fit on ``training_docs``."""

    def iter_ngrams(text):
        padded = ["<s>"] * order + text
        for end in range(order + 1, len(padded) + 1):
            yield [tuple(padded[end - length : end]) for length in range(1, order + 1)]

    ngram_counts = Counter(
        ngram
        for text in training_docs
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    total_bits = 0
    for ngrams in iter_ngrams(tokens):
        prob = corpus_counts[ngrams[0][0]] / corpus_counts.total()
        for ngram in ngrams:
            weight = (
                UNIGRAM_INTERPOLATION_WEIGHT
                if len(ngram) == 1
                else NGRAM_INTERPOLATION_WEIGHT
            )
            if context_counts[ngram[:-1]]:
                prob = (
                    weight * ngram_counts[ngram] / context_counts[ngram[:-1]]
                    + (1 - weight) * prob
                )
        total_bits -= math.log2(prob)
    return total_bits / len(tokens)


@pytest.mark.parametrize("order", [2, 3])
def test_losses_match_leave_one_out_models(spark, many_blocks, order):
    texts = [generate_text(n, 10 * n) for n in range(20)] + [
        "la " * 700,
        None,
        generate_text(5, 50),
        "Ba, ba\nba",
    ]
    target_ids = {1, 2, 5, 8, 13, 19, 20, 21}
    target_df = spark.createDataFrame(
        [(n,) for n in [*target_ids, 5, 999, None]], "doc_id long"
    )
    docs = with_conflicting_columns(documents(spark, texts), "block", "score")
    actual = collect_by_key(cross_entropy_difference(docs, target_df, order))

    words = [(text or "").split() for text in texts]
    target_counts = Counter(word for n in target_ids for word in words[n])
    tokens = [
        [w if target_counts[w] >= 2 else "<unk>" for w in text] + ["</s>"]
        for text in words
    ]
    corpus_counts = Counter(token for text in tokens for token in text)
    assert len(actual) == len(texts)
    for n, doc_tokens in enumerate(tokens):
        expected = [
            brute_force_loss(
                doc_tokens,
                [tokens[m] for m in training_ids if m != n],
                corpus_counts,
                order,
            )
            for training_ids in (target_ids, range(len(texts)))
        ]
        row = actual[n]
        assert row[1:4] == (n in target_ids, len(doc_tokens), doc_tokens.count("<unk>"))
        assert row[4:] == pytest.approx([*expected, expected[0] - expected[1]])


def test_scores_null_ids_duplicates_and_long_texts_with_empty_target(spark):
    rows = [
        (None, generate_text(1, 30)),
        (1, generate_text(2, 100_000)),
        (2, generate_text(3, 40)),
        (2, generate_text(3, 40)),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    scored = cross_entropy_difference(docs, docs.limit(0)).collect()
    assert sorted(row.n_unknown for row in scored) == [30, 40, 40, 100_000]
    assert all(abs(row.score) < 0.1 and not row.in_target for row in scored)


def test_hot_ids_and_duplicate_rows_do_not_skew_blocks_or_change_scores(
    spark, many_blocks, results_of
):
    texts = [generate_text(0, 40)] * 100 + [generate_text(n, 40) for n in range(1, 201)]
    ids = [0] * 100 + [100] * 100 + list(range(200, 300))
    captured_blocks = results_of(Blocks, "deal")
    docs = spark.createDataFrame(list(zip(ids, texts)), DOCUMENT_SCHEMA)
    actual = cross_entropy_difference(docs, documents(spark, [""])).collect()
    assert (
        captured_blocks[0]
        .rows.groupBy("block")
        .agg(F.count("text"))
        .toPandas()
        .iloc[:, 1]
        .max()
        < 40
    )

    unique_id_scores = cross_entropy_difference(
        documents(spark, texts), documents(spark, [""] * 100)
    )
    assert sorted(actual) == sorted(
        (ids[row.doc_id], *row[1:]) for row in unique_id_scores.collect()
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(
            documents(spark, []), documents(spark, ["a"])
        ).collect()
        == []
    )


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, tables):
    scored = target_likeness(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    quartiles = dict(
        scored.groupBy("quality").agg(F.percentile("score", [0.25, 0.75])).collect()
    )
    assert quartiles[0][0] > quartiles[1][1]
