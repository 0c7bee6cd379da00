"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.scaling.scratch import materialize_as_parquet

# Keys with fewer rows than this are never salted, regardless of their share of the table.
HOT_KEY_ROWS_SETTING = "spark.promptmill.minHotGroupRows"
DEFAULT_MIN_HOT_KEY_ROWS = 50_000

# Narrow lookup tables up to this row count are broadcast to avoid shuffling the wide side.
LOOKUP_ROWS_SETTING = "spark.promptmill.maxBroadcastLookupRows"
DEFAULT_MAX_LOOKUP_ROWS = 2_000_000

_SPLITS_PER_TASK = 4
_SAMPLES_PER_HOT_KEY = 200
_MIN_BYTES_PER_CORE = 512 * 1024
_BYTES_THAT_FILL_A_CORE = 16 * 1024 * 1024


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotGroups:
    """A table's hot keys (too many rows for one task) and the number of salt buckets for each.

    This only affects partitioning. A missed or misidentified hot key hurts performance but never
    changes the result.
    """

    keys: Sequence[Column | str]
    pieces_by_hash: Mapping[int, int]
    estimated_rows: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[Column | str]) -> "HotGroups":
        """Detect hot keys by sampling the key columns in a single scan with minimal shuffle.

        A hot key has at least half of an average task's rows, so there are at most two per task.
        """
        spark = rows.sparkSession
        min_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        max_splits = _SPLITS_PER_TASK * shuffle_partition_count(spark)
        top_counts = dict(
            rows.select(F.xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .count()
            .filter(F.col("count") >= min_rows * fraction)
            .orderBy(F.desc("count"), "key_hash")
            .take(max_splits)
        )
        sample_size = top_counts.pop(None, 0)
        split_size = max(sample_size / max_splits, min_rows * fraction / 2)
        salt_counts = {
            key: math.ceil(n / split_size)
            for key, n in top_counts.items()
            if n >= 2 * split_size
        }
        return cls(keys, salt_counts, round(sample_size / fraction))

    @property
    def total_pieces(self) -> int:
        """The total number of salt buckets across all hot keys, or 0 if there are no hot keys."""
        return sum(self.pieces_by_hash.values())

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless it is hot."""
        entries = ", ".join(
            f"{key}L, {count}" for key, count in self.pieces_by_hash.items()
        )
        salt_count = F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*self.keys))
        return F.coalesce(salt_count, F.lit(1))

    @property
    def salted_keys(self) -> list[str]:
        """The join keys used by :meth:`join`, including the salt column if any key is hot."""
        return [*self.keys, "_salt"] if self.total_pieces else list(self.keys)

    def salted(self, rows: DataFrame, salt_source: Column | None = None) -> DataFrame:
        """Add the salt column to ``rows`` if :attr:`salted_keys` includes it.

        The salt is derived from ``salt_source``, which defaults to the input partition ID. That
        default spreads out even duplicate rows and is stable across task retries.
        """
        if not self.total_pieces:
            return rows
        salt_source = F.spark_partition_id() if salt_source is None else salt_source
        return rows.withColumn("_salt", F.pmod(salt_source, self.pieces()).cast("int"))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to a ``lookup`` with few rows per key, salting only the hot keys.

        ``how`` must be an inner, left outer, left semi or left anti join.
        """
        return self.join_salted(self.salted(rows), lookup, how)

    def join_salted(
        self, salted_rows: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Like :meth:`join`, but for rows already returned by :meth:`salted`."""
        if not self.total_pieces:
            return salted_rows.join(lookup, list(self.keys), how)
        salted_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.pieces() - 1))
        )
        return salted_rows.join(salted_lookup, self.salted_keys, how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to avoid skewed tasks.

    A ``lookup`` within the broadcast threshold needs no shuffle, so it uses a regular join.
    Otherwise hot keys are detected in ``rows``, or in ``sized_by`` if given as a cheaper scan.
    """
    if fits_broadcast_threshold(lookup):
        return rows.join(lookup, list(keys), how)
    return HotGroups.of(rows if sized_by is None else sized_by, keys).join(
        rows, lookup, how
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a narrow ``lookup``, broadcasting if within the row limit and salting otherwise."""
    lookup = materialize_as_parquet(lookup, "lookup")
    if fits_broadcast_row_limit(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return HotGroups.of(rows, keys).join(rows, lookup)


def fits_broadcast_row_limit(lookup: DataFrame) -> bool:
    """Return whether a narrow, materialized ``lookup`` can be broadcast, by exact row count."""
    limit = lookup.sparkSession.conf.get(
        LOOKUP_ROWS_SETTING, str(DEFAULT_MAX_LOOKUP_ROWS)
    )
    return lookup.count() <= int(limit)


def fits_broadcast_threshold(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the auto-broadcast threshold."""
    return (
        estimate_size_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, scaled to the selected columns."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes across cores before expensive per-row work.

    Such an input is often a single Parquet row group and would run as a single task. Larger
    inputs already have enough splits and are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_CORE)
    if num_partitions < 2 or size_bytes >= cores * _BYTES_THAT_FILL_A_CORE:
        return rows
    return rows.repartition(num_partitions)
