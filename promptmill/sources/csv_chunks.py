"""Split large CSV files into documents in parallel, without shuffling most of their text.

A *chunk* is a sequence of complete lines (``text``) from a ``file``, ordered by ``place``. A chunk
may start inside a quoted field, so its record boundaries are computed for both cases. This shows
whether the chunk preserves, toggles or resets the quote state, so the actual starting states can
be derived from one narrow row per chunk. Only records that span chunks are then shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.scaling.ordered import OrderedGroups, RunningAggregate
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import join_lookup
from promptmill.sources.csv_syntax import (
    end_of_last_record,
    end_of_open_record,
    first_record,
    strip_byte_order_mark,
)


def chunk_lines(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate the lines of a text scan into chunks, within the task that reads them."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            files, blocks, texts = batch.columns
            chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // chunk_bytes
            chunk_keys = np.column_stack(
                [files.dictionary_encode().indices, blocks, chunk_ids]
            )
            bounds = [
                0,
                *(np.flatnonzero(np.diff(chunk_keys, axis=0).any(axis=1)) + 1),
                len(texts),
            ]
            values = texts.to_pylist()
            chunks = [
                b"\n".join([*values[start:end], b""]) for start, end in pairwise(bounds)
            ]
            yield batch.take(bounds[:-1]).set_column(
                2, "text", pa.array(chunks, texts.type)
            )

    binary_lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "binary(value)",
    )
    position = F.struct("block", F.monotonically_increasing_id().alias("number")).alias(
        "place"
    )
    return binary_lines.mapInArrow(
        concat_lines, "file string, block long, text binary"
    ).select("file", position, F.col("text").cast("string"))


def chunk_texts(files: DataFrame, chunk_chars: int) -> DataFrame:
    """Split the full ``csv_text`` of each ``file`` into chunks."""
    text = strip_byte_order_mark(F.concat("csv_text", F.lit("\n")))
    chunks = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{1,{chunk_chars}}}+[^\n]*+\n?"), 0
    )
    return files.select("file", F.posexplode(chunks).alias("place", "text")).hint(
        "rebalance"
    )


def chunks_to_documents(chunks: DataFrame) -> DataFrame:
    """Return rows of ``file`` and ``csv_text``, each with the header and a subset of records."""
    segments = _align_to_record_boundaries(chunks)
    candidates = segments.withColumn("header", first_record(F.col("text"))).dropna(
        subset="header"
    )
    headers = candidates.groupBy("file").agg(
        F.min(F.struct("order", "header")).alias("first")
    )
    needs_header = F.col("order") != F.col("first.order")
    document = F.concat_ws("\r\n", F.when(needs_header, F.col("first.header")), "text")
    # Keep each file's first segment even if it is blank, so that blank files are still reported.
    filtered_segments = segments.filter(
        (F.col("order") == 0) | first_record(F.col("text")).isNotNull()
    )
    return join_lookup(filtered_segments, headers, ["file"]).select(
        "file", document.alias("csv_text")
    )


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Regroup each ``file`` into ``text`` segments of whole records, with a 0-based ``order``."""
    text = F.col("text")
    end_offsets = {
        "length": F.length(text),
        "open_end": end_of_open_record(text),
        "end_from_outside": end_of_last_record(text, starts_in_quotes=False),
        "end_from_inside": end_of_last_record(text, starts_in_quotes=True),
    }
    chunks = materialize_as_parquet(chunks.withColumns(end_offsets), "csv-chunks")
    with_boundaries = join_lookup(
        chunks, _quote_states(chunks), ["file", "place"]
    ).selectExpr(
        "*",
        "in_quotes AND open_end < 0 AS all_open",
        "CASE WHEN NOT in_quotes THEN 0 WHEN open_end < 0 THEN length ELSE open_end END AS head",
        "if(in_quotes, end_from_inside, end_from_outside) AS tail",
    )
    complete_records = with_boundaries.filter("NOT all_open").selectExpr(
        "file", "2 * ended AS order", "substr(text, head + 1, tail - head) AS text"
    )
    fragments = with_boundaries.selectExpr(
        "file",
        "place",
        """stack(2, 2 * ended - 1, left(text, head),
                    2 * ended + 1, if(all_open, '', substr(text, tail + 1))) AS (order, text)""",
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
    )
    spanning_records = (
        fragments.filter(text != "")
        .groupBy("file", "order")
        .agg(merged_text.alias("text"))
    )
    return complete_records.unionByName(
        materialize_as_parquet(spanning_records, "straddling-records")
    )


def _quote_states(chunks: DataFrame) -> DataFrame:
    """Compute whether each chunk starts inside a quoted field (``in_quotes``).

    ``ended`` is the number of preceding chunks in the file that contain a record boundary.
    """
    transitions = chunks.selectExpr(
        "file",
        "place",
        "open_end",
        "int(end_from_outside < length) AS from_outside",
        "int(end_from_inside < length) AS from_inside",
    )
    toggles_state = F.expr("int(from_outside > from_inside)")
    state_reset = F.expr(
        "if(from_outside = from_inside, struct(place, flips, from_outside), NULL)"
    )
    in_quotes = F.expr(
        "(zeroifnull(flips) - zeroifnull(settled.flips) + zeroifnull(settled.from_outside)) % 2 = 1"
    )
    has_boundary = (~in_quotes | (F.col("open_end") >= 0)).cast("int")
    return (
        OrderedGroups.of(transitions, ["file"], ["place"])
        .with_columns(
            flips=RunningAggregate(F.sum, toggles_state, with_current_row=False)
        )
        .with_columns(
            settled=RunningAggregate(F.max, state_reset, with_current_row=False)
        )
        .with_columns(
            ended=RunningAggregate(F.sum, has_boundary, with_current_row=False)
        )
        .rows()
        .select(
            "file",
            "place",
            in_quotes.alias("in_quotes"),
            F.zeroifnull("ended").alias("ended"),
        )
    )
