"""Bucketed Parquet directories that can be joined by key without a shuffle."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptmill.scaling.skew import HotGroups

KEY_COLUMN = "_key"
HOT_COLUMN = "_hot"
ROWS_PER_BUCKET = 2_000_000

_NO_GLOB_OPTIONS = {"__globPaths__": "false"}


@dataclass(frozen=True)
class Buckets:
    """The bucket spec for a directory bucketed by :data:`KEY_COLUMN`.

    Each bucket is read by a single task. To avoid skew, rows with hot keys are stored in a
    separate partition, which is read in regular splits and uses a broadcast join.
    """

    count: int
    hot_hashes: Sequence[int]
    partition_by: Sequence[str]

    @classmethod
    def fitting(cls, df: DataFrame, partition_by: Sequence[str]) -> "Buckets":
        """Derive a bucket spec for ``df`` from a single scan of its key column."""
        hot_groups = HotGroups.of(df, [KEY_COLUMN])
        max_buckets = int(
            df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        num_buckets = min(
            max_buckets, max(1, math.ceil(hot_groups.estimated_rows / ROWS_PER_BUCKET))
        )
        return cls(num_buckets, list(hot_groups.pieces_by_hash), list(partition_by))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to the new directory ``path``, about one file per bucket and partition."""
        (
            df.withColumns(
                {
                    HOT_COLUMN: self._is_hot(),
                    "_bucket": F.pmod(F.hash(KEY_COLUMN), self.count),
                }
            )
            .hint("rebalance", *self._partitions, "_bucket")
            .drop("_bucket")
            .write.bucketBy(self.count, KEY_COLUMN)
            .sortBy(KEY_COLUMN)
            .options(path=path, **_NO_GLOB_OPTIONS)
            .saveAsTable(_table_name(path), "parquet", partitionBy=self._partitions)
        )
        # Bucketing requires a catalog table. It is external, so dropping it keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {_table_name(path)}")

    def filter(
        self, df: DataFrame, path: str, keys_by_join_type: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Semi- or anti-join ``df``, a plain scan of ``path``, shuffling only the keys."""
        hot_df = df.filter(F.col(HOT_COLUMN)).drop(HOT_COLUMN)
        cold_df = (
            self._table(df.sparkSession, path, hot_df.schema)
            .filter(~F.col(HOT_COLUMN))
            .drop(HOT_COLUMN)
        )
        for how, keys in keys_by_join_type.items():
            hot_df = hot_df.join(
                F.broadcast(keys.filter(self._is_hot()).distinct()), KEY_COLUMN, how
            )
            if keys.count() > self.count * ROWS_PER_BUCKET:
                # Too many keys for the bucket count, so shuffle the table, now the smaller side.
                cold_df = cold_df.repartition(KEY_COLUMN)
            cold_df = cold_df.join(keys, KEY_COLUMN, how)
        return cold_df.unionByName(hot_df)

    def _table(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` through an external table so that Spark knows its bucket spec."""
        name = _table_name(path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in _NO_GLOB_OPTIONS.items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}, {HOT_COLUMN} BOOLEAN) "
            f"USING parquet OPTIONS ({options}) PARTITIONED BY ({', '.join(self._partitions)}) "
            f"CLUSTERED BY ({KEY_COLUMN}) SORTED BY ({KEY_COLUMN}) INTO {self.count} BUCKETS "
            f"LOCATION '{location}'"
        )
        spark.catalog.recoverPartitions(name)
        return spark.table(name)

    @property
    def _partitions(self) -> list[str]:
        return [*self.partition_by, HOT_COLUMN]

    def _is_hot(self) -> Column:
        return F.xxhash64(KEY_COLUMN).isin(list(self.hot_hashes))


def _table_name(path: str) -> str:
    return f"promptmill_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
