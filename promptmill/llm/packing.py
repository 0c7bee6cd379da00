"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A chunk of more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class
``k``, and ``k`` chunks of that class form a sequence. A chunk's sequence is therefore determined
by its index within its class, so tasks only need to share counts to fill sequences independently.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
)
from promptmill.llm.corpus import select_texts
from promptmill.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import HotGroups, shuffle_partition_count

DEFAULT_SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, **options: object
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents` with their ``sequence_id`` and ``offset``.

    Assignment uses only the chunk lengths, so the token ids are written once and shuffled once.
    """
    chunks = chunk_documents(docs, capacity=capacity, **options)
    chunks = materialize_as_parquet(
        chunks.withColumn("row", F.monotonically_increasing_id()), "token-ids"
    )
    assignments = assign_sequences(chunks.select("row", "length"), capacity)
    return chunks.join(assignments.drop("length"), "row").drop("row")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 1,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it according to :func:`piece_lengths`.

    Returns one row per chunk with ``doc_id``, ``start`` (its token offset in the document),
    ``length``, ``doc_tokens`` and ``ids``, encoded as little-endian unsigned 32-bit integers. A
    null or empty text yields only ``end_id``, and duplicate rows are each chunked. The tokenizer
    file only needs to exist on the driver; by default it is read from the directory set in the
    ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = TokenEncoder(path.read_text(encoding="utf-8"))

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded_docs = encoder.encode(batch["text"])
        doc_lengths = np.array([len(ids) + 1 for ids in encoded_docs])
        ids = np.insert(
            np.concatenate(encoded_docs, dtype=TOKEN_ID_DTYPE),
            np.cumsum(doc_lengths - 1),
            end_id,
        )
        chunk_lengths = [
            piece_lengths(n_tokens, capacity, max_padding)
            for n_tokens in doc_lengths.tolist()
        ]
        doc_indices = np.repeat(
            np.arange(len(chunk_lengths)), [len(lengths) for lengths in chunk_lengths]
        )
        lengths = np.concatenate(chunk_lengths)
        offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(ids, offsets),
        }

    return map_batches(select_texts(docs).drop("digest"), chunk_batch, _CHUNK_SCHEMA)


def piece_lengths(tokens: int, capacity: int, max_padding: float) -> list[int]:
    """Return the chunk lengths for a document of ``tokens`` token ids.

    Full-capacity chunks come first. The remainder is kept whole if the padding in its size class's
    slot is at most ``max_padding`` times the document length. Otherwise a chunk that exactly fills
    the next smaller slot is split off, and the process repeats. With a ``max_padding`` of 1, a
    document that fits in one sequence is never split.
    """
    n_full_chunks, remainder = divmod(tokens, capacity)
    lengths = [capacity] * n_full_chunks
    while remainder:
        size_class = capacity // remainder
        fills_slot = remainder == capacity // size_class
        keep_whole = (
            fills_slot or capacity / size_class - remainder <= max_padding * tokens
        )
        lengths.append(remainder if keep_whole else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def assign_sequences(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks`` with a ``length`` from 1 to ``capacity``.

    Sequence ids are consecutive from 0, and chunks within a sequence are contiguous. Each size
    class is ordered by a hash of the chunks' columns, which mixes sources. The order depends on
    input partitioning only if a chunk has too many duplicates for one task. Chunks in each class's
    last, incomplete sequence are packed by first-fit decreasing; their number is bounded by a
    function of ``capacity`` alone.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    rows = unassigned.select(
        F.struct("*").alias("piece"),
        F.expr(f"{capacity} div length").alias("size_class"),
        F.xxhash64("*").alias("draw"),
        F.spark_partition_id().alias("origin"),
    )
    rows = materialize_as_parquet(rows, "pieces")
    hot_hashes = HotGroups.of(rows, ["draw"])
    rows = hot_hashes.salted(rows, F.col("origin")).withColumn(
        "draw", F.xxhash64(*hot_hashes.salted_keys)
    )
    # Range-partition the "draw" hash into lanes to spread even a huge size class across all tasks.
    lane = F.shiftright(
        F.shiftright("draw", 32) * shuffle_partition_count(chunks.sparkSession), 32
    )
    rows = rows.withColumn("lane", lane)
    lane_offsets, n_full_sequences = _lane_plan(rows)

    lane_window = Window.partitionBy("size_class", "lane").orderBy("draw", "piece")
    index_in_class = F.col("pieces_before") + F.row_number().over(lane_window) - 1
    indexed = (
        rows.join(lane_offsets, ["size_class", "lane"])
        .withColumn("number", index_in_class)
        .withColumn("sequence_id", F.expr("first_sequence + number div size_class"))
    )
    in_full_sequence = F.col("sequence_id") < F.col("end_sequence")
    assigned = indexed.filter(in_full_sequence).select("piece", "draw", "sequence_id")
    remainder = (
        indexed.filter(~in_full_sequence)
        .select(*assigned.columns)
        .groupBy()
        .applyInArrow(
            lambda table: _first_fit_decreasing(table, capacity, n_full_sequences),
            assigned.schema,
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("draw", "piece")
    end_offset = F.sum("piece.length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (end_offset - F.col("piece.length")).alias("offset")
    return assigned.union(remainder).select("piece.*", "sequence_id", offset)


def build_sequences(
    assigned_chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``piece_lengths`` and padded ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("pieces.length").alias("piece_lengths"),
            F.rpad(concatenated_ids, capacity * len(padding), F.lit(padding)).alias(
                "ids"
            ),
        )
    )


def _lane_plan(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting offsets of each size class and lane, and the number of full sequences."""
    lane_counts = materialize_as_parquet(
        rows.groupBy("size_class", "lane").count(), "lanes"
    )
    n_full_sequences, map_entries = 0, []
    for size_class, count in sorted(
        lane_counts.groupBy("size_class").sum("count").collect()
    ):
        map_entries.append(
            f"{size_class}, array({n_full_sequences}L, {n_full_sequences + count // size_class}L)"
        )
        n_full_sequences += count // size_class
    ranges_by_class = F.expr(f"map({', '.join(map_entries)})").cast(
        "map<long, array<long>>"
    )
    sequence_range = F.try_element_at(ranges_by_class, "size_class")
    running_count = F.sum("count").over(
        Window.partitionBy("size_class").orderBy("lane")
    )
    lane_offsets = lane_counts.select(
        "size_class",
        "lane",
        (running_count - F.col("count")).alias("pieces_before"),
        sequence_range[0].alias("first_sequence"),
        sequence_range[1].alias("end_sequence"),
    )
    return lane_offsets, n_full_sequences


def _first_fit_decreasing(
    chunks: pa.Table, capacity: int, first_sequence_id: int
) -> pa.Table:
    """Assign each chunk, longest first, to the first sequence with enough remaining capacity."""
    lengths = chunks["piece"].combine_chunks().field("length").to_numpy()
    remaining_capacity = np.full(len(lengths), capacity)
    sequence_indices = np.zeros(len(lengths), np.int64)
    for i in np.lexsort((chunks["draw"].to_numpy(), -lengths)):
        sequence_indices[i] = np.argmax(remaining_capacity >= lengths[i])
        remaining_capacity[sequence_indices[i]] -= lengths[i]
    sequence_ids = pa.array(first_sequence_id + sequence_indices)
    return chunks.drop_columns("sequence_id").append_column("sequence_id", sequence_ids)
