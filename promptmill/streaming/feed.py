"""Streaming source and replay helper for the delivery feed."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.schema import FEED_SCHEMA
from promptmill.sources.folder import UNLIMITED_FILE_AGE_OPTIONS
from promptmill.sources.replay import REPLAY_BATCHES, split_by_arrival_time
from promptmill.streaming.job import StreamJob
from promptmill.streaming.windows import FinalizedWindowJob


def read_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream deliveries from the Parquet files that arrive in ``landing_dir``.

    File names must not contain the glob characters ``*?[]{}``, which make Spark read other files
    twice.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(str(landing_dir))
    )


def replay_feed(
    job: StreamJob,
    feed_df: DataFrame,
    landing_dir: str,
    batch_count: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an entire archived feed through ``job`` and return the job's output.

    Batches are written in ``received_at`` order, and the job is restarted for each one.
    """
    batches = split_by_arrival_time(feed_df, "received_at", batch_count)
    for batch_df in batches:
        batch_df.write.mode("append").parquet(str(landing_dir))
        if batch_df is batches[-1] and isinstance(job, FinalizedWindowJob):
            job.declare_complete()
        job.catch_up(read_feed_stream(job.spark, landing_dir))
    return job.read()
