"""Exact maximum inner product search with norm buckets, based on LEMP (Teflioudi and Gemulla, 2016).

Each query is first scored against the vectors with the largest norms. Its k-th best score is a
lower bound for its final results, which prunes all buckets whose norms are too small to reach it.
Query blocks are then joined with the remaining buckets. Within a bucket, the bound becomes a local
cosine threshold, and each query uses norm or coordinate pruning before computing exact products.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, map_batches, map_partitions
from promptmill.scaling.scratch import materialize_as_parquet

# Norms within a bucket differ by less than this factor, so 64-bit vectors have under 600 levels.
_NORM_LEVEL_RATIO = 1.1
_ZERO_NORM_LEVEL = -1
_NO_LOWER_BOUND = -(2**63)
_FOCUS_COORDINATES = 4
# Fetching a candidate by coordinate costs about as much as this many products in a dense scan.
_COORDINATE_COST = 4
_QUERY_BATCH_SIZE = 128
# Every bound is relaxed by this tolerance so that rounding errors can't prune a true result.
_ROUNDING_TOLERANCE = 1e-6

_VECTOR_TYPE = pa.list_(pa.int64())
_LOWER_BOUND_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "vector": _VECTOR_TYPE, "floor": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 5, bucket_size: int = 2048
) -> DataFrame:
    """Return the top ``k`` items per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Scores are exact and must fit in 64 bits.
    Ties go to the smaller ``vec_id``, and items with the query's own id are excluded. Rows with a
    null id, vector or component are dropped. Vectors with fewer dimensions are zero-padded.
    Duplicate items are retained; queries are deduplicated by id, keeping the greatest vector.
    """
    items = _add_row_ids(
        _filter_valid_vectors(items).withColumn("norm", _l2_norm()), "vectors"
    )
    longest = items.orderBy(F.desc("norm"), "vec_id").limit(bucket_size).toArrow()
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries = map_batches(
        queries, partial(_add_lower_bounds, longest=longest, k=k), _LOWER_BOUND_SCHEMA
    )
    min_item_norm = F.try_divide("floor", _l2_norm()) * (1 - _ROUNDING_TOLERANCE)
    queries = _add_row_ids(
        queries.withColumn("level", _norm_level(min_item_norm)), "queries"
    )

    items = items.withColumn("level", _norm_level(F.col("norm"))).drop("norm")
    buckets, bucket_ends = _group_by_norm_level(items, bucket_size, "items")
    query_blocks, query_levels = _group_by_norm_level(queries, bucket_size, "queries")
    buckets_to_scan = {
        level: max(
            (end for item_level, end in bucket_ends.items() if item_level >= level),
            default=1,
        )
        for level in query_levels
    }
    bucket_id = F.explode(
        F.sequence(F.lit(0), _lookup_by_level(buckets_to_scan) - 1)
    ).alias("number")
    # Force a sort-merge join: Spark's size estimate ignores the exploded copies of each block, so
    # it could wrongly choose a broadcast.
    block_pairs = query_blocks.select("queries", bucket_id).join(
        buckets.drop("level").hint("merge"), "number"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block, bucket in zip(batch["queries"], batch["items"]):
                yield _NormBucket(bucket.values).search(block.values, k)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_partitions(block_pairs, search_partition, _MATCH_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _add_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id, so even duplicate rows spread across groups."""
    return materialize_as_parquet(
        df.withColumn("row", F.monotonically_increasing_id()), name
    )


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _norm_level(norm: Column) -> Column:
    return F.when(norm >= 1, F.floor(F.log(_NORM_LEVEL_RATIO, norm))).otherwise(
        _ZERO_NORM_LEVEL
    )


def _lookup_by_level(values: Mapping[int, int]) -> Column:
    entries = ", ".join(f"{level}, {value}" for level, value in values.items())
    return F.try_element_at(F.expr(f"map({entries})").cast("map<long, long>"), "level")


def _group_by_norm_level(
    df: DataFrame, group_size: int, output_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Split each level into groups of about ``group_size`` rows, numbered by descending level.

    Also returns, for each level, the cumulative number of groups at or above it.
    """
    level_counts = df.groupBy("level").count().collect()
    group_counts = {
        level: math.ceil(count / group_size)
        for level, count in sorted(level_counts, reverse=True)
    }
    group_ends = dict(zip(group_counts, accumulate(group_counts.values())))
    group_id = (
        _lookup_by_level(group_ends)
        - 1
        - F.pmod(F.xxhash64("row"), _lookup_by_level(group_counts))
    )
    members = F.collect_list(F.struct(*df.drop("level", "row").columns)).alias(
        output_col
    )
    return df.groupBy("level", group_id.alias("number")).agg(members), group_ends


def _add_lower_bounds(queries: pa.RecordBatch, longest: pa.Table, k: int) -> Columns:
    lower_bounds = np.full(queries.num_rows, _NO_LOWER_BOUND)
    if longest.num_rows >= k:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_padded_matrix(queries["vector"])
        item_vectors = _to_padded_matrix(longest["vector"].combine_chunks())
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            scores = _exact_inner_products(query_vectors[batch], item_vectors)
            scores[query_ids[batch, None] == longest["vec_id"].to_numpy()] = (
                _NO_LOWER_BOUND
            )
            lower_bounds[batch] = np.partition(scores, -k)[:, -k]
    return {
        "vec_id": queries["vec_id"],
        "vector": queries["vector"],
        "floor": lower_bounds,
    }


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert ``vectors`` to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_inner_products(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using Python integers if doubles could round."""
    num_dims = min(queries.shape[1], items.shape[1])
    queries = queries[:, :num_dims]
    items = items[:, :num_dims]
    left = queries.astype(float)
    right = items.astype(float)
    if num_dims * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) >= 2**53:
        left = queries.astype(object)
        right = items.astype(object)
    return (left @ right.T).astype(np.int64)


class _NormBucket:
    """A bucket of vectors with similar norms, sorted by descending norm."""

    def __init__(self, items: pa.StructArray):
        vectors = _to_padded_matrix(items.field("vector"))
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = items.field("vec_id").to_numpy()[order]
        self.vectors = vectors[order]
        self.norms = norms[order]
        self.directions = self.vectors / np.maximum(self.norms, 1)[:, None]
        self.by_coordinate = np.argsort(self.directions.T)

    def search(self, queries: pa.StructArray, k: int) -> Columns:
        """Return each query's top ``k`` items in this bucket that meet its score lower bound."""
        query_ids, lower_bounds = (
            queries.field(name).to_numpy() for name in ("vec_id", "floor")
        )
        vectors = _to_padded_matrix(queries.field("vector"))[:, : self.vectors.shape[1]]
        matches = [np.zeros((3, 0), np.int64)]
        for query_indices, candidates in self._candidates(vectors, lower_bounds):
            scores = _exact_inner_products(
                vectors[query_indices], self.vectors[candidates]
            )
            is_not_self = query_ids[query_indices, None] != self.ids[candidates]
            rows, columns = np.nonzero(
                (scores >= lower_bounds[query_indices, None]) & is_not_self
            )
            scores = scores[rows, columns]
            item_ids = self.ids[candidates][columns]
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_k = np.lexsort((item_ids, -scores, rows))[ranks < k]
            matches.append(
                np.stack(
                    [
                        query_ids[query_indices][rows[top_k]],
                        item_ids[top_k],
                        scores[top_k],
                    ]
                )
            )
        return dict(zip(_MATCH_SCHEMA.names, np.hstack(matches)))

    def _candidates(
        self, vectors: np.ndarray, lower_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and candidate item indices, using the cheaper pruning method per query."""
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)
        min_item_norms = lower_bounds / norms * (1 - _ROUNDING_TOLERANCE)
        scan_lengths = np.searchsorted(-self.norms, -min_item_norms, side="right")
        min_cosines = np.where(
            lower_bounds > 0, min_item_norms / max(self.norms[0], 1), -1
        )
        focus_coords, low, high = _feasible_ranges(
            vectors / norms[:, None], min_cosines
        )
        starts, ends = self._positions(focus_coords[:, 0], low[:, 0], high[:, 0])
        use_coord_pruning = (ends - starts) * _COORDINATE_COST < scan_lengths

        for query in np.flatnonzero(use_coord_pruning):
            candidates = self.by_coordinate[
                focus_coords[query, 0], starts[query] : ends[query]
            ]
            values = self.directions[candidates[:, None], focus_coords[query]]
            is_feasible = ((values >= low[query]) & (values <= high[query])).all(axis=1)
            yield np.array([query]), candidates[is_feasible]
        scan_queries = np.flatnonzero(~use_coord_pruning & (scan_lengths > 0))
        scan_queries = scan_queries[np.argsort(scan_lengths[scan_queries])]
        for start in range(0, len(scan_queries), _QUERY_BATCH_SIZE):
            query_indices = scan_queries[start : start + _QUERY_BATCH_SIZE]
            yield query_indices, np.arange(scan_lengths[query_indices[-1]])

    def _positions(
        self, coordinates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the start and end index of each range in the items sorted by its coordinate."""
        positions = np.zeros((2, len(coordinates)), np.int64)
        for coordinate in np.unique(coordinates):
            values = self.directions[self.by_coordinate[coordinate], coordinate]
            mask = coordinates == coordinate
            positions[:, mask] = np.searchsorted(values, [low[mask], high[mask]])
        return positions


def _feasible_ranges(
    directions: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query's largest-magnitude coordinates and their lower and upper bounds.

    The bounds hold for every unit vector that meets the query's cosine threshold.
    """
    focus_coords = np.argsort(-np.abs(directions))[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(directions, focus_coords, 1), -1, 1)
    )
    max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None]
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _ROUNDING_TOLERANCE
    high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _ROUNDING_TOLERANCE
    return focus_coords, low, high
