"""Compute connected components by recursive graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list (``left``, ``right``) to its ``component``.

    A component is identified by one of its nodes. Edges are hash-partitioned on both endpoints
    into partitions of bounded size, so high-degree nodes don't cause skew. Each partition
    contracts its edges into star graphs. Every node is then assigned to one of its star centers,
    and the remaining edges between centers are processed recursively. Centers are chosen at
    random, so even a long chain converges in a logarithmic number of rounds.
    """
    links = materialize_as_parquet(links.select("left", "right"), "links")
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    schema = links.toDF("node", "component").schema
    stars_df = materialize_as_parquet(
        links.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in links.columns
            }
        )
        .withColumn(
            "part", F.pmod(F.xxhash64("left_rank", "right_rank"), F.lit(num_partitions))
        )
        .groupBy("part")
        .applyInArrow(_contract_to_stars, schema.toNullable()),
        "stars",
    )
    if num_partitions == 1:
        return stars_df
    min_rank_center = F.min_by("component", F.xxhash64("component", F.lit(seed))).alias(
        "component"
    )
    centers_df = materialize_as_parquet(
        stars_df.groupBy("node").agg(min_rank_center), "centres"
    )
    contracted_edges_df = (
        map_to_components(
            map_to_components(stars_df.toDF("left", "right"), "left", centers_df),
            "right",
            centers_df,
        )
        .filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        .distinct()
    )
    center_components_df = connected_components(
        contracted_edges_df, links_per_task, seed + 1
    )
    return materialize_as_parquet(
        map_to_components(centers_df, "component", center_components_df), "components"
    )


def map_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component ID. Unmatched nodes are unchanged."""
    joined_df = salted_join(df, components_df.toDF(column, "new_label"), [column])
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Map each node in ``links`` to the lowest-ranked node in its partition-local component."""
    endpoints = pa.concat_arrays(
        links["left"].chunks + links["right"].chunks
    ).dictionary_encode()
    ranks = np.zeros(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([links["left_rank"], links["right_rank"]])
    rank_order = np.argsort(ranks)
    left, right = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    roots = np.arange(len(rank_order))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.table({"node": nodes, "component": nodes.take(roots)})
