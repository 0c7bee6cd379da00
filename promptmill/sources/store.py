"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=...`` directory and becomes visible only once a numbered commit
marker references it. An interrupted job leaves an uncommitted directory that readers ignore, so it
is safe to retry. Files are never overwritten, so running queries are unaffected by new writes.
Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from promptmill.scaling.skew import fits_broadcast_threshold, fits_broadcast_row_limit
from promptmill.sources.buckets import HOT_COLUMN, KEY_COLUMN, Buckets
from promptmill.sources.folder import Folder, escape_glob

TOMBSTONE_COLUMN = "_removed"

AuditHook = Callable[[DataFrame], None] | None

_VERSION_PREFIX = "version="
_COMMIT_MARKER = "_commits/{number:010d}.json"


@dataclass(frozen=True)
class Version:
    """Metadata for one commit. A snapshot holds the full table; other versions are deltas."""

    number: int
    path: str
    is_snapshot: bool
    progress: int | None
    size: int
    schema: StructType
    buckets: Buckets | None


class VersionedTable:
    """A table that supports atomic overwrites and appends.

    A write may record its input offset, such as a streaming batch ID, as ``progress``. It is
    skipped if the table has already reached that offset, which makes retries idempotent.
    """

    many_writes, very_many_writes = 24, 1_000

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._committed: dict[int, Version] = {}
        self._last_seen = 0

    def history(self, as_of: int | None = None) -> Iterator[Version]:
        """Iterate over committed versions, newest first, starting at ``as_of`` if given."""
        latest_number = self._last_number()
        return map(
            self._version,
            range(latest_number if as_of is None else min(latest_number, as_of), 0, -1),
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the table has no commits."""
        return next(self.history(), None)

    def has_reached(self, progress: int | None) -> bool:
        """Return whether the input up to ``progress`` has already been committed."""
        return _has_reached_progress(self.latest(), progress)

    def remembers(self, version_number: int) -> bool:
        """Return whether the data for ``version_number`` and all later versions is still retained."""
        if version_number > self._last_number():
            return False
        base_number = self._live_versions(version_number)[0].number
        required_versions = takewhile(
            lambda version: version.number >= base_number, self.history()
        )
        return all(
            Folder(self.spark, version.path).exists() for version in required_versions
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of`` if given."""
        return self._scan(self._live_versions(as_of)).drop("version")

    def replace(
        self, df: DataFrame, progress: int | None = None, audit: AuditHook = None
    ) -> None:
        """Overwrite the table with ``df``, unless ``audit`` raises on the staged rows."""
        self._write(df, progress, is_snapshot=True, audit=audit)

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, progress, is_snapshot=False)

    def compact(self) -> None:
        """Rewrite the current contents as a single snapshot."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact the table once enough deltas have accumulated.

        The threshold is ``many_writes`` if the deltas total at least 25% of the base version's
        size, and ``very_many_writes`` otherwise. This keeps the cost of compaction proportional to
        the data written since the last one.
        """
        base, *deltas = self._live_versions()
        has_grown = 4 * sum(version.size for version in deltas) >= base.size
        if len(deltas) >= (self.many_writes if has_grown else self.very_many_writes):
            self.compact()

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned version directories that a retention policy may delete."""
        live_paths = {version.path for version in self._live_versions()}
        paths = (
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name.startswith(_VERSION_PREFIX)
        )
        return [
            path for path in paths if path not in live_paths and path < max(live_paths)
        ]

    def _last_number(self) -> int:
        """Return the latest version number.

        Uses exponential search from the last version seen to avoid a directory listing.
        """
        step = 1
        while self._version(self._last_seen + step):
            self._last_seen, step = self._last_seen + step, 2 * step
        while step := step // 2:
            if self._version(self._last_seen + step):
                self._last_seen += step
        return self._last_seen

    def _version(self, number: int) -> Version | None:
        """Return the version committed as ``number``, if any. Commit markers are cached once read."""
        if number not in self._committed:
            marker = self._folder.read_text(_COMMIT_MARKER.format(number=number))
            if marker is not None:
                metadata = json.loads(marker)
                metadata["path"] = f"{self.path}/{metadata.pop('folder')}"
                metadata["schema"] = StructType.fromJson(metadata["schema"])
                metadata["buckets"] = metadata["buckets"] and Buckets(
                    **metadata["buckets"]
                )
                self._committed[number] = Version(number, **metadata)
        return self._committed.get(number)

    def _live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot and the deltas committed after it, oldest first."""
        live_versions = []
        for version in self.history(as_of):
            live_versions.append(version)
            if version.is_snapshot:
                break
        if not live_versions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return live_versions[::-1]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = versions[-1].schema
        paths = [escape_glob(version.path) for version in versions]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(
            *(name for name in [*schema.names, "version"] if name in df.columns)
        )

    def _write(
        self,
        df: DataFrame,
        progress: int | None,
        is_snapshot: bool,
        audit: AuditHook = None,
    ) -> None:
        latest = self.latest()
        if _has_reached_progress(latest, progress):
            return
        number = latest.number + 1 if latest else 1
        folder_name = f"{_VERSION_PREFIX}{number:010d}-{uuid.uuid4().hex[:12]}"
        folder = Folder(self.spark, f"{self.path}/{folder_name}")
        buckets = self._write_files(df, folder, is_snapshot)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(escape_glob(folder.path)))
        metadata = {
            "folder": folder_name,
            "is_snapshot": is_snapshot,
            "progress": latest.progress if latest and progress is None else progress,
            "size": folder.size(),
            "schema": df.schema.jsonValue(),
            "buckets": buckets and asdict(buckets),
        }
        self._folder.write_text(
            _COMMIT_MARKER.format(number=number), json.dumps(metadata)
        )

    def _write_files(
        self, df: DataFrame, folder: Folder, is_snapshot: bool
    ) -> Buckets | None:
        """Write the data files for one version and return their bucket layout, if bucketed."""
        df.write.parquet(folder.path, partitionBy=self.partition_by or None)
        return None


def _has_reached_progress(version: Version | None, progress: int | None) -> bool:
    if version is None or version.progress is None or progress is None:
        return False
    return version.progress >= progress


def _can_broadcast(keys: DataFrame) -> bool:
    return fits_broadcast_threshold(keys) or fits_broadcast_row_limit(keys)


class KeyedTable(VersionedTable):
    """A merge-on-read table that supports upserts and deletes by key.

    An upsert writes only the changed rows, which are merged with the latest snapshot at read
    time. Periodic compaction into a new snapshot keeps reads cheap. Snapshots are bucketed by key,
    so merges and lookups move only the changed or requested keys and never shuffle the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, progress: int | None = None) -> None:
        """Upsert ``df``, inserting new keys and replacing all stored rows for existing keys.

        ``df`` must have one row per key. If it includes ``TOMBSTONE_COLUMN``, rows where that
        column is true delete their key instead.
        """
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        self.append(df, progress)
        self.compact_if_due()

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._overlay(self._live_versions(as_of), {})

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``lookup_df``."""
        keys_df = lookup_df.select(self._key()).distinct()
        return self._overlay(self._live_versions(), {"left_semi": keys_df})

    def upserted(self, after_version: int, as_of: int) -> DataFrame:
        """Return the rows at version ``as_of`` that were upserted after ``after_version``."""
        newer_versions = takewhile(
            lambda version: version.number > after_version, self.history(as_of)
        )
        upserts = [version for version in newer_versions if not version.is_snapshot]
        return (
            self._newest(upserts) if upserts else self.read(as_of).filter(F.lit(False))
        )

    def _write_files(
        self, df: DataFrame, folder: Folder, is_snapshot: bool
    ) -> Buckets | None:
        if not is_snapshot:
            df.write.parquet(folder.path)
            return None
        keyed_df = df.select("*", self._key())
        buckets = Buckets.fitting(keyed_df, self.partition_by)
        buckets.write(keyed_df, folder.qualified_path())
        return buckets

    def _overlay(
        self, versions: list[Version], keys_by_join_type: dict[str, DataFrame]
    ) -> DataFrame:
        """Merge the snapshot and upserts in ``versions``, filtered by joining on the given keys."""
        upserts = [version for version in versions if not version.is_snapshot]
        dfs = []
        if upserts:
            changes_df = self._newest(upserts).select("*", self._key())
            for join_type, keys_df in keys_by_join_type.items():
                changes_df = changes_df.join(keys_df, KEY_COLUMN, join_type)
            dfs.append(changes_df)
            keys_by_join_type = keys_by_join_type | {
                "left_anti": self._scan(upserts).select(self._key())
            }
        if versions[0].is_snapshot:
            dfs.insert(0, self._filter_snapshot(versions[0], keys_by_join_type))
        return reduce(
            lambda left, right: left.unionByName(right),
            (df.drop(KEY_COLUMN) for df in dfs),
        )

    def _filter_snapshot(
        self, snapshot: Version, keys_by_join_type: dict[str, DataFrame]
    ) -> DataFrame:
        schema = StructType([*snapshot.schema, StructField(HOT_COLUMN, BooleanType())])
        df = self.spark.read.schema(schema).parquet(escape_glob(snapshot.path))
        df = df.select("*", self._key())
        if all(map(_can_broadcast, keys_by_join_type.values())):
            for join_type, keys_df in keys_by_join_type.items():
                df = df.join(F.broadcast(keys_df), KEY_COLUMN, join_type)
        else:
            path = Folder(self.spark, snapshot.path).qualified_path()
            df = snapshot.buckets.filter(df, path, keys_by_join_type)
        return df.select(*snapshot.schema.names)

    def _key(self) -> Column:
        """Return the key columns as a struct, which makes joins on them null-safe."""
        return F.struct(*self.keys).alias(KEY_COLUMN)

    def _newest(self, upserts: Sequence[Version]) -> DataFrame:
        """Return the latest row per key across ``upserts``, excluding deleted keys.

        Assumes each upsert has at most one row per key.
        """
        changes_df = self._scan(upserts)
        if len(upserts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        return changes_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(
            "_age", TOMBSTONE_COLUMN, "version"
        )
