"""Readers for the input tables, stored as ``NAME.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.schema import FEED_SCHEMA, REQUIRED_COLUMNS, require_columns


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``prompt_logs``, the typed log with one row per prompt."""
    log_df = read_table(spark, tables_dir, "prompt_logs")
    require_columns(log_df, REQUIRED_COLUMNS)
    return log_df


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``prompt_feed``, which holds new prompts, resends and corrections as delivered."""
    feed_df = read_table(spark, tables_dir, "prompt_feed")
    require_columns(feed_df, FEED_SCHEMA.names)
    return feed_df.select(*FEED_SCHEMA.names)
