"""Utilities for replaying archived deliveries in arrival order, for backfills and test runs."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.clock import timestamp_ntz_lit
from promptmill.schema import LOG_COLUMNS

REPLAY_BATCHES = 3


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time intervals of ``arrival_col``, earliest first."""
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time is None:
        return [df]
    batches = []
    for batch_number in range(1, num_batches):
        cutoff = min_time + (max_time - min_time) * batch_number / num_batches
        in_batch = F.col(arrival_col) <= timestamp_ntz_lit(cutoff)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


def unpack_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``csv_text`` from the executors to a file named after its ``file_id``.

    Spark's writer supports any file system but creates a subdirectory per file, which every later
    listing must traverse. For a ``file:`` URI, the files are written directly, which is ten times
    faster. On a cluster, that URI must point to a directory shared by all nodes, as Spark's own
    writer and readers also require.
    """
    files_df = archive_df.select("file_id", "csv_text")
    if output_dir.startswith("file:"):
        _write_plain_files(files_df, output_dir)
    else:
        files_df.write.mode("append").partitionBy("file_id").text(output_dir)


def _write_plain_files(files_df: DataFrame, uri: str) -> None:
    output_dir = Path(uri.removeprefix("file:"))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_dir.mkdir(parents=True, exist_ok=True)
        for batch in batches:
            for file_id, text in zip(*batch.columns, strict=True):
                # Write to a hidden file, then rename, so a failed task never exposes a partial file.
                temp_path = output_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(text.as_buffer())
                temp_path.rename(output_dir / f"{file_id}.csv")
            yield batch.select(["file_id"])

    files_df.mapInArrow(write_files, "file_id long").write.format("noop").mode(
        "append"
    ).save()


def with_file_ids(log_df: DataFrame) -> DataFrame:
    """Derive ``file_id`` from ``source_file`` in a log loaded from :func:`unpack_files` output."""
    file_id = F.regexp_extract("source_file", r"-?\d+", 0).cast("long")
    return log_df.select(file_id.alias("file_id"), *LOG_COLUMNS)
