"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the distinct texts.
2. Compute a weighted MinHash signature for each text and hash each band to an LSH bucket.
3. Verify the members of each bucket against its pivot. This connects most of a group of near
   duplicates with one comparison per member.
4. Verify members still outside their bucket's main cluster against all of the bucket's members,
   tile by tile. The resulting clusters match those from verifying every pair in every bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, map_batches, map_partitions
from promptmill.llm.blocks import Blocks
from promptmill.llm.components import connected_components, map_to_components
from promptmill.llm.corpus import drop_documents, deduplicate_documents, select_texts
from promptmill.llm.weighted_minhash import compute_band_hashes, intersection_weight
from promptmill.llm.words import split_words, rolling_hashes
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import HotGroups, salted_join

_SLICE_WEIGHT = 250_000
_ROUNDING_TOLERANCE = 1e-9

_TEXT_SCHEMA = pa.schema({"digest": pa.binary(), "text": pa.string()})
_EDGE_SCHEMA = pa.schema({"left": pa.binary(), "right": pa.binary()})
_VECTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "weight": pa.float64(),
        "reach": pa.float64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is about one in
    twenty million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Two texts match if the weighted Jaccard similarity of their shingles is at least the threshold,
    and clusters are the connected components of the matches. Case and punctuation are ignored.
    With N documents, a shingle found in ``df`` distinct texts has weight
    ``tf * (1 + log_N(N / df))``. Using base N limits a rare shingle to twice the weight of a common
    one, so small edits can't outweigh a heavily duplicated text.

    Returns one row per document with ``doc_id``, ``class_id``, ``class_size``, ``is_duplicate``
    and ``digest``. ``class_id`` is the cluster's smallest ``doc_id``, nulls last. That document is
    the representative: all others are flagged as duplicates, except exact copies of its row. A
    text shorter than a shingle is treated as one shingle. Texts without words, including null and
    empty ones, match only identical texts.
    """
    texts = select_texts(docs)
    digests = texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    digests = materialize_as_parquet(digests, "text-digests")
    n_documents, text_bytes = digests.agg(F.count("*"), F.sum("bytes")).first()
    vectors = _build_weighted_vectors(texts, n_documents, text_bytes or 0, similarity)
    components = _cluster_texts(
        materialize_as_parquet(vectors, "shingle-vectors"), similarity.threshold
    )

    assignments = digests.select("doc_id", "digest", F.col("digest").alias("component"))
    assignments = materialize_as_parquet(
        map_to_components(assignments, "component", components), "text-classes"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    clusters = assignments.groupBy("component").agg(
        F.min(sort_key).alias("head"), F.count("*").alias("n")
    )
    clusters = materialize_as_parquet(clusters.filter(F.col("n") > 1), "class-heads")
    return salted_join(assignments, clusters, ["component"]).select(
        "doc_id",
        F.coalesce("head.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        F.coalesce(sort_key != F.col("head"), F.lit(False)).alias("is_duplicate"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per cluster: one with the smallest ``doc_id``."""
    clusters = cluster_near_duplicates(docs, similarity).filter(F.col("class_size") > 1)
    clusters = materialize_as_parquet(clusters, "duplicates")
    representatives = (
        clusters.filter(~F.col("is_duplicate")).groupBy("doc_id", "digest").count()
    )
    filtered_docs = drop_documents(docs, clusters.filter("is_duplicate"))
    return deduplicate_documents(
        filtered_docs, representatives.filter(F.col("count") > 1)
    )


def _build_weighted_vectors(
    texts: DataFrame, documents: int, text_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingle weights and LSH buckets for distinct texts with enough overlap to match."""
    deduplicated = map_partitions(
        texts.select(*_TEXT_SCHEMA.names), _deduplicate_within_partition, _TEXT_SCHEMA
    )
    blocks = Blocks.deal(deduplicated, F.col("digest"), text_bytes).distinct("digest")

    def count_document_frequencies(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_indices, _ = _build_postings(
            block, similarity.shingle_words
        )
        return shingles, np.bincount(shingle_indices)[:, None]

    vectorize = partial(_vectorize_block, documents=documents, similarity=similarity)
    return blocks.map(
        vectorize, _VECTOR_SCHEMA, blocks.totals(count_document_frequencies)
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each text once per partition, so a heavily duplicated text doesn't skew its block."""
    seen = set()
    for batch in batches:
        digests = batch["digest"].to_pylist()
        row_by_digest = {
            digest: row for row, digest in enumerate(digests) if digest not in seen
        }
        seen.update(row_by_digest)
        new_rows = batch.take(pa.array(row_by_digest.values(), pa.int64()))
        yield {name: new_rows[name] for name in _TEXT_SCHEMA.names}


def _build_postings(block: pa.Table, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return a block's sorted distinct shingles, followed by its postings ordered by text.

    The postings are three parallel arrays: text index, shingle index and term frequency.
    """
    words = split_words(block["text"].to_pylist())
    shingle_starts, hashes = words.runs(shingle_words)
    word_counts = words.counts()
    short_texts = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    short_text_hashes = [
        rolling_hashes(
            words.hashes[words.bounds[i] : words.bounds[i + 1]], word_counts[i]
        )
        for i in short_texts
    ]
    shingles, shingle_indices = np.unique(
        np.concatenate([hashes, *short_text_hashes]), return_inverse=True
    )
    text_indices = np.concatenate([words.owners()[shingle_starts], short_texts])
    postings, term_freqs = np.unique(
        text_indices << 32 | shingle_indices, return_counts=True
    )
    return shingles, postings >> 32, postings & 0xFFFFFFFF, term_freqs


def _vectorize_block(
    block: pa.Table,
    text_counts: np.ndarray,
    documents: int,
    similarity: SimilarityConfig,
) -> Columns:
    """Compute TF-IDF vectors and LSH buckets for the texts in a block that could have a match.

    Shingles unique to one text can never be in an intersection, so only their total weight is
    kept, and MinHash samples it as a single key. The remaining shared weight determines ``reach``,
    an upper bound on the weight of any matching text.
    """
    shingles, text_indices, shingle_indices, term_freqs = _build_postings(
        block, similarity.shingle_words
    )
    text_counts = text_counts[shingle_indices]
    idf = np.maximum(1, 2 - np.log(text_counts) / math.log(max(documents, 2)))
    weights = term_freqs * idf
    is_shared = text_counts > 1
    unique_weights = np.bincount(text_indices, weights * ~is_shared, block.num_rows)
    text_indices, shingles, weights = (
        text_indices[is_shared],
        shingles[shingle_indices[is_shared]],
        weights[is_shared],
    )
    shared_weights = np.bincount(text_indices, weights, block.num_rows)
    total_weights = shared_weights + unique_weights
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    candidates = np.flatnonzero(shared_weights > threshold * total_weights)

    offsets = np.searchsorted(text_indices, np.arange(block.num_rows + 1))
    spans = [slice(offsets[i], offsets[i + 1]) for i in candidates]
    digests = block["digest"].take(candidates)
    buckets = []
    for span, digest, unique_weight in zip(
        spans, digests.to_pylist(), unique_weights[candidates]
    ):
        keys, key_weights = shingles[span], weights[span]
        if unique_weight:
            keys = np.append(keys, np.frombuffer(digest, "<u8", count=1))
            key_weights = np.append(key_weights, unique_weight)
        buckets.append(
            compute_band_hashes(
                keys, key_weights, similarity.bands, similarity.band_size
            )
        )
    return {
        "digest": digests,
        "weight": total_weights[candidates],
        "reach": (shared_weights * (1 + threshold) / threshold - total_weights)[
            candidates
        ],
        "shingles": [shingles[span].view(np.int64) for span in spans],
        "weights": [weights[span] for span in spans],
        "buckets": buckets,
    }


def _cluster_texts(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the connected components of verified matches between texts that share a bucket."""
    text_struct = F.struct("weight", "reach", "digest")
    members = vectors.select(
        text_struct.alias("text"), F.explode("buckets").alias("bucket")
    )
    hot_buckets = HotGroups.of(members, ["bucket"])
    pivot_sort_key = F.struct(F.col("text.weight") / F.col("text.reach"), "text")
    weight_bounds = F.struct(
        F.min("text.weight").alias("weight"), F.max("text.reach").alias("reach")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min_by("text", pivot_sort_key).alias("pivot"),
        weight_bounds.alias("anyone"),
    )
    buckets = materialize_as_parquet(buckets.filter(F.col("size") > 1), "buckets")
    members = hot_buckets.join(members, buckets, "inner").filter(
        _passes_weight_filter("text", "anyone")
    )
    members = materialize_as_parquet(
        members.select("bucket", "text", "pivot"), "bucket-members"
    )

    pivot_components = connected_components(
        _find_pivot_edges(members, vectors, threshold)
    )
    members = members.selectExpr(
        "bucket", "text.digest", "text.weight", "text.digest component"
    )
    members = materialize_as_parquet(
        map_to_components(members, "component", pivot_components), "bucket-classes"
    )
    merge = partial(_merge_clusters, threshold=threshold)
    merge_edges = map_batches(
        _build_comparison_tiles(members, vectors, hot_buckets), merge, _EDGE_SCHEMA
    )
    return connected_components(
        pivot_components.toDF(*_EDGE_SCHEMA.names).union(merge_edges)
    )


def _passes_weight_filter(left_col: str, right_col: str) -> Column:
    """Check that each text's weight is within the other's ``reach``, as a match requires."""
    left, right = F.col(left_col), F.col(right_col)
    return (left["weight"] <= right["reach"]) & (right["weight"] <= left["reach"])


def _meets_threshold(
    intersection: np.ndarray, weight_sums: np.ndarray, threshold: float
) -> np.ndarray:
    return intersection >= (threshold - _ROUNDING_TOLERANCE) * (
        weight_sums - intersection
    )


def _find_pivot_edges(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the (text, pivot) pairs whose exact similarity meets the threshold."""
    pairs = (
        members.filter(_passes_weight_filter("text", "pivot"))
        .select(
            F.col("text.digest").alias("left"), F.col("pivot.digest").alias("right")
        )
        .filter(F.col("left") != F.col("right"))
        .distinct()
    )
    pairs = materialize_as_parquet(pairs, "pivot-pairs")
    left, right = (
        vectors.select("digest", "weight", "shingles", "weights").toDF(
            side, f"{side}_weight", f"{side}_shingles", f"{side}_weights"
        )
        for side in _EDGE_SCHEMA.names
    )
    vector_pairs = salted_join(
        pairs.join(left, "left"), right, ["right"], "inner", sized_by=pairs
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        columns = [
            batch[f"{side}_{field}"]
            for side in _EDGE_SCHEMA.names
            for field in ("shingles", "weights")
        ]
        intersection = [
            intersection_weight(*(cell.values.to_numpy() for cell in row))
            for row in zip(*columns)
        ]
        weight_sums = batch["left_weight"].to_numpy() + batch["right_weight"].to_numpy()
        is_match = _meets_threshold(np.array(intersection), weight_sums, threshold)
        return {side: batch[side].filter(is_match) for side in _EDGE_SCHEMA.names}

    return map_batches(vector_pairs, verify_pairs, _EDGE_SCHEMA)


def _build_comparison_tiles(
    members: DataFrame, vectors: DataFrame, hot_buckets: HotGroups
) -> DataFrame:
    """Pair every ``outsiders`` slice with every ``members`` slice in each multi-cluster bucket.

    ``outsiders`` are the texts outside the bucket's main cluster, the one with the highest total
    weight. Slices are bounded in weight, and therefore in size, so that no single task has to
    process an entire large bucket.
    """
    main_cluster = F.max(F.struct("weight", "component"))
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            main_cluster["component"].alias("main_class"),
            F.ceil((F.sum("weight") - main_cluster["weight"]) / _SLICE_WEIGHT).alias(
                "rows"
            ),
            F.ceil(F.sum("weight") / _SLICE_WEIGHT).alias("columns"),
        )
        .filter(F.col("classes") > 1)
    )

    def assign_tile(row: Column, column: Column, is_outsider: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_outsider).alias("asks")
        )

    rows, columns = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in ("rows", "columns")
    )
    hashed_row, hashed_column = (
        F.pmod(F.xxhash64("digest"), count_col) for count_col in ("rows", "columns")
    )
    member_tiles = F.transform(rows, lambda row: assign_tile(row, hashed_column, False))
    outsider_tiles = F.transform(
        columns, lambda column: assign_tile(hashed_row, column, True)
    )
    is_outsider = F.col("component") != F.col("main_class")
    tile_assignments = F.when(
        is_outsider, F.concat(member_tiles, outsider_tiles)
    ).otherwise(member_tiles)
    text_struct = F.struct("component", "weight", "shingles", "weights")
    return (
        hot_buckets.join(
            members, materialize_as_parquet(buckets, "open-buckets"), "inner"
        )
        .join(vectors.select("digest", "shingles", "weights"), "digest")
        .select("bucket", text_struct.alias("text"), F.inline(tile_assignments))
        .repartition("bucket", "row", "column")
        .groupBy("bucket", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("asks"), F.col("text"))).alias("outsiders"),
            F.collect_list(F.when(~F.col("asks"), F.col("text"))).alias("members"),
        )
    )


def _merge_clusters(tiles: pa.RecordBatch, threshold: float) -> Columns:
    """Compare each tile's ``outsiders`` with its ``members`` and return one edge per cluster merge."""
    edges = set()
    for outsiders, members in zip(tiles["outsiders"], tiles["members"]):
        texts = pa.concat_arrays([outsiders.values, members.values])
        shingles = texts.field("shingles")
        shingle_indices = (
            shingles.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        weights = texts.field("weights").flatten().to_numpy()
        offsets = shingles.offsets.to_numpy()
        total_weights = texts.field("weight").to_numpy()
        components = texts.field("component").dictionary_encode()
        component_ids = components.dictionary.to_pylist()
        labels = components.indices.to_numpy().copy()
        query_weights = np.zeros(len(shingle_indices))
        for i in range(len(outsiders)):
            span = slice(offsets[i], offsets[i + 1])
            query_weights[shingle_indices[span]] = weights[span]
            intersection = np.add.reduceat(
                np.minimum(query_weights[shingle_indices], weights), offsets[:-1]
            )
            query_weights[shingle_indices[span]] = 0
            is_match = _meets_threshold(
                intersection, total_weights + total_weights[i], threshold
            )
            for matched_label in np.unique(labels[is_match & (labels != labels[i])]):
                edges.add((component_ids[labels[i]], component_ids[matched_label]))
                labels[labels == matched_label] = labels[i]
    return {"left": [left for left, _ in edges], "right": [right for _, right in edges]}
