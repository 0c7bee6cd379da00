import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm.decontamination import detect_benchmark_overlap, drop_contaminated
from promptmill.llm.tiling import greedy_string_tiling
from promptmill.llm.words import mix64
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    replace_words,
    plain_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(pattern)
                    and j + n < len(text)
                    and pattern[i + n] == text[j + n]
                ):
                    n += 1
                best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_match:
            return tiles
        pattern[i : i + n], text[j : j + n] = [-1] * n, [-2] * n
        tiles.append(best)


@settings(deadline=None, database=None, max_examples=200)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    hashed = [mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text)]
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_overlaps_match_all_pairs_tiling(spark, split_hot_groups):
    template = "which of the following answers is the right one"
    items = [f"{template} {generate_text(n, 12 + 3 * n)}" for n in range(6)] + [
        generate_text(9, 40),
        "la " * 12,
    ]
    items.append(f"{template} then")
    rng = random.Random(1)
    texts = [template, "la " * 40, "la " * 5]
    for n in range(50):
        words = rng.choice(items).split()
        split_points = sorted(rng.sample(range(len(words)), rng.randint(0, 4)))
        parts = [words[a:b] for a, b in zip([0, *split_points], [*split_points, None])]
        parts = rng.sample(parts, rng.randint(1, len(parts)))
        texts.append(
            f" {generate_text(100 + n, 6)} ".join(
                " ".join(part) for part in [[], *parts, []]
            )
        )

    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = collect_by_key(
        detect_benchmark_overlap(documents(spark, texts), benchmark)
    )
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(n for *_, n in brute_force_tiles(item, plain_words(text), 5))
            / len(item)
            for item in map(plain_words, items)
        ]
        n_matches = sum(coverage >= 0.5 for coverage in coverages)
        best_match = (
            (coverages.index(max(coverages)), pytest.approx(max(coverages)))
            if n_matches
            else (None, 0)
        )
        assert actual[doc_id][1:5] == (n_matches > 0, n_matches, *best_match)
    assert 10 < sum(row.contaminated for row in actual.values()) < 45


def test_spans_locate_reordered_passages(spark):
    first = generate_text(1, 10)
    second = generate_text(2, 10)
    text = f"😀 {generate_text(3, 50_000)}. {second.upper()}!\n{generate_text(4, 20)} ({first})"
    benchmark = spark.createDataFrame([(7, f"{first}. {second}.")] * 2, ITEMS_SCHEMA)
    (row,) = detect_benchmark_overlap(documents(spark, [text]), benchmark).collect()
    assert (row.item_id, row.n_items, row.coverage) == (7, 1, 1.0)
    assert [text[span.start : span.end] for span in row.spans] == [
        second.upper(),
        first,
    ]


def test_drops_only_contaminated_rows_from_edge_case_input(spark):
    item = generate_text(1, 30)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(2, 40)),
        (3, "yes"),
        (3, "yes"),
        (4, item[:40]),
    ]
    rows = [
        *clean_rows,
        (None, item),
        (3, replace_words(item, 14)),
        (5, item),
        (5, item),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "digest", "item_id"
    )
    benchmark = spark.createDataFrame(
        [(None, item), (1, None), (2, ""), (3, "yes")], ITEMS_SCHEMA
    )
    filtered_df = drop_contaminated(
        docs, with_conflicting_columns(benchmark, "doc_id", "item")
    )
    assert filtered_df.columns == docs.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_empty_inputs_have_no_overlap(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert (
        not detect_benchmark_overlap(
            documents(spark, [generate_text(1, 20)]), empty_benchmark
        )
        .first()
        .contaminated
    )
    assert (
        detect_benchmark_overlap(documents(spark, []), empty_benchmark).collect() == []
    )
