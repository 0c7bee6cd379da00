"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into runs and splits them at shared range boundaries. Each range then
does a k-way merge of its segments from all runs using a loser tree. Boundaries are full sort keys,
which are unique per row, so even duplicates of a single capture can be spread across many ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.llm.batches import lengths_to_offsets, to_list_array
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import shuffle_partition_count

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_MIN_CAPTURES_PER_TASK = 64
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1_000_000


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT form used by web archives, e.g. ``org,example)/a?b=1&c=2``.

    Lowercases the URL, reverses the host and sorts the query parameters. Strips the scheme, user
    info, ``www``, default ports, fragment and trailing slash. A null URL is treated as empty.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, r"^:(80|443)$", ""),
        F.lit(")/"),
        F.regexp_replace(path, r"^/|/$", ""),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )


def build_capture_index(
    captures: DataFrame, captures_per_range: int = 100_000
) -> DataFrame:
    """Add ``url_key``, a global ``position`` and a per-URL ``capture_number`` to ``captures``.

    Both numbers are 1-based. Rows are ordered by URL key, then ``captured_at`` (ISO string, nulls
    first), then a hash of the whole row. Duplicate rows get consecutive numbers. The result is
    stored by range and sorted within each range. Existing columns with those three names are
    overwritten.
    """
    captures = captures.drop("url_key", "position", "capture_number")
    entries = captures.select(F.struct("*"), url_key(F.col("url"))).toDF(
        "capture", "url_key"
    )
    tiebreakers = F.hex(F.xxhash64("capture")), F.hex(F.monotonically_increasing_id())
    captured_at = F.coalesce(F.col("capture.captured_at").cast("string"), F.lit(""))
    entries = entries.withColumn(
        "key", F.concat_ws(" ", "url_key", captured_at, *tiebreakers)
    )
    entries = materialize_as_parquet(entries, "index-entries")
    boundaries = _sample_range_boundaries(entries, captures_per_range)

    def split_runs_by_range(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            range_ids = [
                bisect_right(boundaries, key) for key in run["key"].to_pylist()
            ]
            distinct_range_ids, sizes = np.unique(
                np.array(range_ids, np.int32), return_counts=True
            )
            segments = to_list_array(run.to_struct_array(), lengths_to_offsets(sizes))
            yield pa.record_batch({"range": distinct_range_ids, "segment": segments})

    segments = entries.select(
        F.lit(0).alias("range"), F.array(F.struct("*")).alias("segment")
    )
    placeholder_columns = {
        name: F.lit(0).cast("long") for name in ("range", "rank", "number")
    }
    merged_df = materialize_as_parquet(
        entries.sortWithinPartitions("key")
        .mapInArrow(split_runs_by_range, segments.schema.toNullable())
        .groupBy("range")
        .applyInArrow(
            _merge_range,
            entries.drop("key").withColumns(placeholder_columns).schema.toNullable(),
        ),
        "index-ranges",
    )
    continues_previous_url = F.col("url_key") == F.col("open_history.url_key")
    capture_offset = F.when(
        continues_previous_url, F.col("open_history.captures")
    ).otherwise(0)
    return merged_df.join(_range_starts(merged_df), "range").select(
        "capture.*",
        "url_key",
        (F.col("entries_before") + F.col("rank")).alias("position"),
        (capture_offset + F.col("number")).alias("capture_number"),
    )


def merge_sorted_runs(runs: Sequence[Sequence[str]]) -> Iterator[tuple[int, int]]:
    """Merge sorted ``runs``, yielding (run, index) pairs in key order. Ties go to the earlier run.

    Uses a loser tree: each internal node stores the loser of its comparison, so replacing the
    winner takes one comparison per level (Knuth, The Art of Computer Programming, 5.4.1).
    """

    def make_leaf(run: int, index: int) -> tuple[bool, str, int, int]:
        is_exhausted = index == len(runs[run])
        return is_exhausted, "" if is_exhausted else runs[run][index], run, index

    num_runs = len(runs)
    if not num_runs:
        return
    winners = [None] * num_runs + [make_leaf(run, 0) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        run, index = winner[2:]
        yield run, index
        winner = make_leaf(run, index + 1)
        node = num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def _sample_range_boundaries(entries: DataFrame, captures_per_range: int) -> list[str]:
    """Pick boundary keys for evenly sized ranges. Sampling affects balance, not correctness."""
    num_entries = entries.count()
    parallelism = min(
        shuffle_partition_count(entries.sparkSession),
        num_entries // _MIN_CAPTURES_PER_TASK,
    )
    num_ranges = max(1, parallelism, math.ceil(num_entries / captures_per_range))
    fraction = min(
        1.0, min(_MAX_SAMPLES, _SAMPLES_PER_RANGE * num_ranges) / max(num_entries, 1)
    )
    keys = sorted(
        entries.select("key").sample(fraction, seed=0).toArrow()["key"].to_pylist()
    )
    return (
        [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)]
        if keys
        else []
    )


def _merge_range(segments: pa.Table) -> pa.Table:
    """Merge one range's sorted segments and add range-local row numbers, overall and per URL."""
    runs = segments["segment"].combine_chunks()
    entries = runs.flatten()
    keys = entries.field("key").to_pylist()
    offsets = lengths_to_offsets(runs.value_lengths().to_numpy()).tolist()
    merge_order = merge_sorted_runs(
        [keys[start:end] for start, end in pairwise(offsets)]
    )
    entries = entries.take([offsets[run] + index for run, index in merge_order])
    url_ids = entries.field("url_key").dictionary_encode().indices.to_numpy()
    ranks = np.arange(1, len(entries) + 1)
    return pa.table(
        {
            "capture": entries.field("capture"),
            "url_key": entries.field("url_key"),
            "range": np.full(len(entries), segments["range"][0].as_py()),
            "rank": ranks,
            "number": ranks - np.searchsorted(url_ids, url_ids),
        }
    )


def _range_starts(merged_df: DataFrame) -> DataFrame:
    """Return each range's row offset, plus the previous range's last URL and its running count."""
    last_entry = F.max(F.struct("rank", "url_key", "number")).alias("last")
    range_window = Window.orderBy("range")
    cumulative_captures = F.sum("number").over(range_window.partitionBy("url_key"))
    offsets_df = (
        merged_df.groupBy("range")
        .agg(last_entry)
        .select("range", "last.*")
        .withColumn("captures", cumulative_captures)
        .select(
            "range",
            (F.sum("rank").over(range_window) - F.col("rank")).alias("entries_before"),
            F.lag(F.struct("url_key", "captures"))
            .over(range_window)
            .alias("open_history"),
        )
    )
    return materialize_as_parquet(offsets_df, "range-starts")
