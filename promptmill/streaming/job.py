"""Base class for streaming jobs, managing output paths, checkpoints and the query lifecycle."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import is_local
from promptmill.scaling.skew import shuffle_partition_count
from promptmill.sources.folder import (
    LISTING_TASKS,
    LISTING_TASKS_SETTING,
    few_listing_tasks,
)

logger = logging.getLogger(__name__)

# Defaults for queries started by this module. Values set on the session take precedence.
STREAM_SETTINGS = {
    # State grows with traffic, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Pre-aggregate a high-volume user's prompts into a few sessions before shuffling by user.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Limit file listing parallelism; Spark would otherwise launch one task per file in a batch.
    LISTING_TASKS_SETTING: LISTING_TASKS,
}
_QUERY_START_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 10


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``folder``.

    Restarting with the same folder resumes from the checkpoints without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = str(folder)
        self.rules = rules

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the job from the historical log before its first run. No-op by default."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger, such as ``processingTime="1 minute"``."""
        queries = []
        with _QUERY_START_LOCK, _stream_settings(
            stream.sparkSession
        ), ExitStack() as on_failure:
            for name, writer in self._writers(stream).items():
                if trigger:
                    writer = writer.trigger(**trigger)
                queries.append(
                    writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self, stream: DataFrame) -> int:
        """Process all available data, then stop. Return the late row count, as in :meth:`run`."""
        return self.run(stream, availableNow=True)

    def run(self, stream: DataFrame, **trigger: str | bool) -> int:
        """Run until all queries terminate and return the number of late rows dropped.

        Drops are also logged as they occur. Spark counts them after aggregating each micro-batch
        by window, so one dropped row may represent several deliveries.
        """
        # File sources list their directory using the session's config, not the query's copy of it.
        with few_listing_tasks(stream.sparkSession):
            return _await_all(self.start(stream, **trigger))

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log ensures exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming settings to the session.

    A query copies the session config when it starts, so the settings are only needed until then.
    """
    overrides = {
        key: spark.conf.get(key, value) for key, value in STREAM_SETTINGS.items()
    }
    if is_local(spark):
        # Each partition's state store writes files on every batch, so extra partitions add overhead.
        num_cores = spark.sparkContext.defaultParallelism
        overrides["spark.sql.shuffle.partitions"] = str(
            min(shuffle_partition_count(spark), num_cores)
        )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _await_all(queries: list[StreamingQuery]) -> int:
    """Wait until all queries terminate or one fails, and return the number of late rows dropped."""
    last_batch_ids, dropped_count = {}, 0
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                q
                for q in active_queries
                if not q.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
            dropped_count += sum(
                _count_dropped_rows(query, last_batch_ids) for query in queries
            )
        return dropped_count
    finally:
        for query in queries:
            query.stop()


def _count_dropped_rows(query: StreamingQuery, last_batch_ids: dict[str, int]) -> int:
    """Count rows dropped by the watermark since the last poll, updating ``last_batch_ids``."""
    dropped_count = 0
    for progress in query.recentProgress:
        if progress.numInputRows and progress.batchId > last_batch_ids.get(
            query.id, -1
        ):
            last_batch_ids[query.id] = progress.batchId
            dropped_count += sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
    if dropped_count:
        logger.warning(
            "Dropped %d rows that landed out of received_at order", dropped_count
        )
    return dropped_count
