"""Compute corpus-wide shingle or n-gram counts and return them to the documents containing them.

Exploding texts to one row per n-gram, grouping and joining back would shuffle about 20 times the
corpus size. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block
pre-aggregates its keys and sends them as packed requests to the shards that own them. Each shard
sums the counts and responds in request order. A key therefore costs about seven bytes per block
that contains it, and even a hot key present in every document adds at most one row per block.

With very many shards, a block would have only one or two keys per shard and packing would not
help, so the fan-out of each sender is capped. Above the cap, keys are routed through relays
(intermediate aggregators). Each relay sums one key range for a group of senders, forwards a
request as if it were a block, and propagates the responses back. A relay holds about as many keys
as a block.

Shards compare keys by their low 40 bits. The number of shards grows with the corpus, so at any
scale fewer than one key in a million collides with another and shares its count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from promptmill.llm.batches import (
    Columns,
    to_binary_array,
    binary_to_numpy,
    lengths_to_offsets,
    to_list_array,
)
from promptmill.scaling.skew import shuffle_partition_count

BLOCK_BYTES_SETTING = "spark.promptmill.corpusBlockBytes"
DEFAULT_BLOCK_BYTES = 4 * 1024 * 1024

# With the defaults, up to 128 GiB of text needs no relay stage, and up to 4 PiB needs one.
MAX_RECEIVERS_SETTING = "spark.promptmill.corpusMaxReceivers"
DEFAULT_MAX_RECEIVERS = 32_768

_MIN_BYTES_PER_TASK = 256 * 1024
_KEY_BYTES, _RELAYED_KEY_BYTES = 5, 8
_COUNT_OVERFLOW_MARKER = 255

_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shard": pa.int32(),
        "small": pa.binary(),
        "large": pa.list_(pa.int64()),
    }
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("keys", pa.binary()))


@dataclass(frozen=True)
class Blocks:
    """A DataFrame partitioned by a ``block`` ID column with values in ``[0, count)``."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, key: Column, text_bytes: int) -> "Blocks":
        """Hash-partition ``df`` into blocks by ``key``, so task retries are deterministic."""
        spark = df.sparkSession
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        parallelism = min(
            shuffle_partition_count(spark), text_bytes // _MIN_BYTES_PER_TASK
        )
        num_blocks = max(1, parallelism, math.ceil(text_bytes / block_bytes))
        block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")
        return cls(df.withColumn("block", block_id).repartition("block"), num_blocks)

    def distinct(self, *columns: str) -> "Blocks":
        """Deduplicate on ``columns`` within each block, without an extra shuffle."""
        return Blocks(self.rows.dropDuplicates(["block", *columns]), self.count)

    def totals(
        self,
        count_keys: Callable[..., tuple[np.ndarray, np.ndarray]],
        *prior_totals: DataFrame,
    ) -> DataFrame:
        """Aggregate per-key counts across all blocks, for use in :meth:`map`.

        ``count_keys`` takes the same arguments as the function passed to :meth:`map`. It must
        return the block's distinct 64-bit hashes in ascending order, and a matrix with one row of
        counts per hash.
        """
        max_receivers = self.rows.sparkSession.conf.get(
            MAX_RECEIVERS_SETTING, str(DEFAULT_MAX_RECEIVERS)
        )
        hops = _plan_shuffle_hops(self.count, int(max_receivers))

        def build_block_requests(block: pa.Table, *totals: np.ndarray) -> Columns:
            return _build_requests(
                block["block"][0].as_py(), *count_keys(block, *totals), hops
            )

        return _resolve_requests(
            self.map(build_block_requests, _REQUEST_SCHEMA, *prior_totals), hops[1:]
        )

    def map(
        self, func: Callable[..., Columns], schema: pa.Schema, *totals: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and its flattened counts from each of ``totals``."""
        spark_schema = from_arrow_schema(schema)
        grouped_blocks = self.rows.groupBy("block")
        if not totals:
            return grouped_blocks.applyInArrow(
                lambda block: pa.table(func(block), schema), spark_schema
            )
        steps = range(len(totals))

        def process_block(block, responses):
            responses = responses.sort_by("shard")
            counts = [
                _decode_counts(responses.filter(pc.field("step") == step))
                for step in steps
            ]
            return pa.table(func(block, *counts), schema)

        tagged_totals = [totals[step].withColumn("step", F.lit(step)) for step in steps]
        grouped_responses = reduce(DataFrame.unionByName, tagged_totals).groupBy(
            "block"
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, spark_schema
        )


def _plan_shuffle_hops(num_blocks: int, max_receivers: int) -> list[int]:
    """Return the number of key ranges after each shuffle hop. The final ranges are the shards."""
    if max_receivers < 2:
        raise ValueError(f"{MAX_RECEIVERS_SETTING} must be at least 2")
    num_hops = max(1, math.ceil(math.log2(num_blocks) / math.log2(max_receivers)))
    fan_out = math.ceil(num_blocks ** (1 / num_hops))
    return [fan_out**hop for hop in range(1, num_hops + 1)]


def _build_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, hops: list[int]
) -> Columns:
    """Range-partition the sorted ``keys`` by their high bits into one request row per receiver.

    Each group of ``hops[0]`` consecutive senders shares the same set of receivers.
    """
    num_ranges, *remaining_hops = hops
    receiver_ids = sender_id // num_ranges * num_ranges + (
        (keys >> 32) * num_ranges >> 32
    ).astype(np.int32)
    starts = np.flatnonzero(np.diff(receiver_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    key_bytes = _RELAYED_KEY_BYTES if remaining_hops else _KEY_BYTES
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    return {
        "block": np.full(len(starts), sender_id),
        "shard": receiver_ids[starts],
        "keys": to_binary_array(low_bytes, offsets),
        **_encode_counts(counts.ravel(), offsets * counts.shape[1]),
    }


def _resolve_requests(requests_df: DataFrame, remaining_hops: list[int]) -> DataFrame:
    """Return the global totals for each request row, relaying through any ``remaining_hops``."""

    def aggregate_shard(requests):
        _, key_indices, sums = _sum_counts_by_key(requests, _KEY_BYTES)
        return _build_responses(requests, sums[key_indices])

    def relay_requests(requests):
        keys, _, sums = _sum_counts_by_key(requests, _RELAYED_KEY_BYTES)
        return pa.table(
            _build_requests(requests["shard"][0].as_py(), keys, sums, remaining_hops),
            _REQUEST_SCHEMA,
        )

    def relay_responses(requests, responses):
        keys, key_indices, _ = _sum_counts_by_key(requests, _RELAYED_KEY_BYTES)
        return _build_responses(
            requests,
            _decode_counts(responses.sort_by("shard")).reshape(len(keys), -1)[
                key_indices
            ],
        )

    grouped_requests = requests_df.groupBy("shard")
    if not remaining_hops:
        return grouped_requests.applyInArrow(
            aggregate_shard, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    relayed_df = grouped_requests.applyInArrow(
        relay_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    grouped_responses = _resolve_requests(relayed_df, remaining_hops[1:]).groupBy(
        "block"
    )
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        relay_responses, from_arrow_schema(_RESPONSE_SCHEMA)
    )


def _sum_counts_by_key(requests: pa.Table, key_bytes: int) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, each requested key's index into them, and per-key sums."""
    low_bytes = binary_to_numpy(requests["keys"], np.uint8).reshape(-1, key_bytes)
    requested_keys = np.pad(low_bytes, ((0, 0), (0, 8 - key_bytes))).view("<u8").ravel()
    keys, key_indices = np.unique(requested_keys, return_inverse=True)
    counts = _decode_counts(requests).reshape(len(requested_keys), -1)
    return (
        keys,
        key_indices,
        np.column_stack([np.bincount(key_indices, column) for column in counts.T]),
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(requests["small"]).to_numpy())
    routing_columns = {"block": requests["block"], "shard": requests["shard"]}
    return pa.table(
        {**routing_columns, **_encode_counts(totals.ravel(), offsets)}, _RESPONSE_SCHEMA
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> Columns:
    """Encode each count as one byte, with an overflow list for the few that don't fit."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "small": to_binary_array(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_list_array(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = binary_to_numpy(table["small"], np.uint8).astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = (
        table["large"].combine_chunks().flatten().to_numpy()
    )
    return counts
