import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from promptmill.llm.components import connected_components
from promptmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from promptmill.llm.weighted_minhash import (
    intersection_weight,
    compute_minhash_signature,
)
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    replace_words,
    plain_words,
    generate_text,
    with_conflicting_columns,
)


def smallest_connected(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts):
    def count_shingles(text):
        words = plain_words(text)
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    weights = {
        text: Counter(
            {
                s: n * (2 - math.log(doc_freq[s], len(texts)))
                for s, n in shingles.items()
            }
        )
        for text, shingles in counts.items()
    }

    def is_near_duplicate(left, right):
        union = (weights[left] | weights[right]).total()
        return (
            left == right
            or union
            and (weights[left] & weights[right]).total() >= 0.8 * union
        )

    pairs = combinations(range(len(texts)), 2)
    edges = [(i, j) for i, j in pairs if is_near_duplicate(texts[i], texts[j])]
    return smallest_connected(range(len(texts)), edges)


@pytest.mark.parametrize("size", [3, 400])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 6, (2, size))
    intersection = intersection_weight(keys, weights_a, keys[1:], weights_b[1:])
    collisions = compute_minhash_signature(
        keys, weights_a, 6000
    ) == compute_minhash_signature(keys[1:], weights_b[1:], 6000)
    similarity = intersection / (weights_a.sum() + weights_b[1:].sum() - intersection)
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)


def test_clusters_match_brute_force(spark, many_blocks, split_hot_groups, monkeypatch):
    monkeypatch.setattr("promptmill.llm.near_duplicates._SLICE_WEIGHT", 1000)
    rng = random.Random(0)
    texts = []
    for seed, (n_words, n_copies) in enumerate(
        [(120, 60), (300, 15), (40, 8), (800, 4)]
    ):
        original = generate_text(seed, n_words)
        for copy_index in range(n_copies):
            positions = rng.sample(range(n_words), rng.randint(0, n_words // 30))
            texts.append(
                replace_words(original, *positions, mark=f"c{copy_index % 40}x")
            )
    source_words = generate_text(10, 400).split()
    texts += [
        " ".join(source_words[start : start + 150]) for start in range(0, 240, 12)
    ]
    template = generate_text(11, 100)
    texts += [f"{template} {generate_text(20 + n, 4 + n)}" for n in range(20)]
    texts += [
        generate_text(50, 30) * 3,
        generate_text(50, 30) * 9,
        "Two words",
        "two, WORDS!",
        "",
        "",
        "?",
        "!",
    ]
    rng.shuffle(texts)

    actual = collect_by_key(cluster_near_duplicates(documents(spark, texts)))
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert 20 < len(cluster_sizes) < len(texts) - 60
    assert {
        i: (row.class_id, row.class_size, row.is_duplicate) for i, row in actual.items()
    } == {
        i: (cluster_id, cluster_sizes[cluster_id], i != cluster_id)
        for i, cluster_id in expected.items()
    }


def test_keeps_one_row_per_cluster_from_edge_case_input(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 200)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, 7)),
        (7, None),
        (6, ""),
        (None, short_text),
        (None, generate_text(3, 9)),
    ]
    rows += [
        (9, short_text),
        (9, short_text),
        (9, generate_text(4, 50)),
        (10, short_text.upper()),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "digest", "key", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (1, 3, 5, 6, 8)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)]
    edges += [(200, 201), (201, 200), (300, 300)]
    edges_df = spark.createDataFrame(edges, "left int, right int")
    actual = dict(connected_components(edges_df, links_per_task=30).collect())
    expected = smallest_connected(actual, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 4
    )
