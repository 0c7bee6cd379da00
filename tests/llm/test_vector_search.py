import math
import operator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from promptmill.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from promptmill.llm.vector_search import (
    _NormBucket,
    _add_row_ids,
    _group_by_norm_level,
    quantize,
    top_inner_products,
)
from tests.llm.texts import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, v)), i) for i, v in items if i != query_id
        ]
        results += [
            (query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])
        ]
    return sorted(results)


def search(spark, queries, items, **options):
    dfs = [spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, items)]
    dfs = [with_conflicting_columns(df, "norm", "level", "score", "row") for df in dfs]
    return sorted(map(tuple, top_inner_products(*dfs, **options).collect()))


def test_matches_brute_force_with_varied_norms_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 4)) * np.exp(rng.uniform(0, 5, (900, 1)))
    vectors[:300] *= 400 / np.linalg.norm(vectors[:300], axis=1, keepdims=True)
    vectors = (
        vectors.astype(int).tolist() + [[200, 200, 200, 200]] * 100 + [[0, 0, 0, 0]] * 8
    )
    items = list(enumerate(vectors))
    queries = items[::7]
    actual = search(spark, queries, items, k=3, bucket_size=200)
    assert actual == brute_force_top_k(queries, items, 3)


def test_handles_edge_case_vectors_and_negative_scores(spark):
    valid_rows = [
        (1, [5, 5]),
        (2, [-9, -9]),
        (3, [-1]),
        (4, []),
        (5, [-3, -3, 70]),
        (3, [-1]),
    ]
    valid_rows += [(6, [-(2**31) - 1, 1])]
    invalid_rows = [(None, [1, 1]), (8, None), (9, [1, None])]
    actual = search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, k=4, bucket_size=4
    )
    assert actual == brute_force_top_k(dict(valid_rows).items(), valid_rows, 4)


def test_handles_fewer_than_k_items(spark):
    assert search(spark, [(1, [2])], [(1, [2]), (2, [-3])]) == [(1, 1, 2, -6)]
    assert search(spark, [(1, [2])], []) == search(spark, [], []) == []


def test_prunes_by_coordinate_at_high_cosine_and_by_norm_at_low_cosine():
    angles = np.linspace(0, 2 * np.pi, 360, endpoint=False)
    circle = (1000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int)
    bucket = _NormBucket(
        pa.array([{"vec_id": n, "vector": v} for n, v in enumerate(circle.tolist())])
    )
    score_thresholds = np.array([990_000, 1, 1_100_000])
    candidates = bucket._candidates(np.array([[1000, 0]] * 3), score_thresholds)
    assert {
        tuple(query_indices): len(items) for query_indices, items in candidates
    } == {(0,): 17, (1,): 360}


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    assert [row[0] for row in df.select(quantize(F.col("v"))).collect()] == [
        [128, -1],
        [],
        *[None] * 5,
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW embeddings AS FROM '{tables}/embeddings.parquet'")
        expected = conn.sql(NEAREST_VECTORS_SQL).fetchall()
    assert sorted(map(tuple, nearest_vectors(spark, tables).collect())) == sorted(
        expected
    )


def test_duplicate_rows_are_distributed_across_buckets(spark):
    duplicates_df = spark.createDataFrame(
        [(7, [3, 4])] * 1000, VECTORS_SCHEMA
    ).withColumn("level", F.lit(0))
    buckets_df, _ = _group_by_norm_level(
        _add_row_ids(duplicates_df, "copies"), 100, "items"
    )
    sizes = [len(bucket["items"]) for bucket in buckets_df.collect()]
    assert sum(sizes) == 1000 and max(sizes) < 150
