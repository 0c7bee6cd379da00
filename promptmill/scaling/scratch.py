"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from promptmill.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory if the setting is missing. On a cluster, a
    checkpoint directory must be configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="promptmill-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    folder = Folder(spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def materialize_as_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet so that Spark plans with its actual size, not an estimate."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
