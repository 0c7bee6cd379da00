"""Jobs that load CSV files or text records into a typed log and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.scaling.skew import repartition_small_input
from promptmill.schema import LOG_COLUMNS
from promptmill.sources.csv_logs import parse_documents
from promptmill.sources.csv_text import read_documents
from promptmill.sources.fields import (
    DEFAULT_LOG_FORMAT,
    LogFormat,
    bad_values_reason,
    cast_fields,
)
from promptmill.sources.folder import Folder
from promptmill.sources.store import VersionedTable


class RejectedInputError(ValueError):
    """Raised when a strict load finds a file or record that would otherwise be quarantined."""


class LoadedLog:
    """A typed log and its quarantined records.

    Both are partitions of the same table, so the input is parsed only once and an interrupted
    load cannot leave a record in both or in neither.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by=["outcome"])

    def replace(self, records: DataFrame, strict: bool = False) -> None:
        """Overwrite the log with ``records``, quarantining those with a non-null ``reason``."""
        self.table.replace(
            _with_outcome(records), audit=_raise_on_rejected_records if strict else None
        )

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if ``batch_id`` is already committed."""
        self.table.append(_with_outcome(records), batch_id)
        self.table.compact_if_due()

    def accepted(self) -> DataFrame:
        """Return the records that passed validation."""
        return (
            self.table.read()
            .filter("outcome = 'accepted'")
            .drop("outcome", "reason", "original")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected files and records, with their ``reason`` and ``original`` text."""
        return self.table.read().filter("outcome = 'quarantined'").drop("outcome")


def _with_outcome(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "outcome", F.nvl2("reason", F.lit("quarantined"), F.lit("accepted"))
    )


def _raise_on_rejected_records(records: DataFrame) -> None:
    rejected_df = records.filter("outcome = 'quarantined'")
    example = rejected_df.drop(*LOG_COLUMNS, "original", "outcome").first()
    if example is not None:
        raise RejectedInputError(
            f"The input has rejected records, such as {example.asDict()}"
        )


def require_destination_outside_source(
    spark: SparkSession, source: str, destination: str
) -> None:
    """Raise if the destination is inside the source, where the next load would read it as input."""
    if Folder(spark, source).contains(Folder(spark, destination)):
        raise ValueError(f"The destination {destination} must not lie inside {source}")


def load_csv_logs(
    spark: SparkSession,
    source: str,
    destination: str,
    strict: bool = False,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> LoadedLog:
    """Load a CSV file, or a directory of CSV files with varying schemas, into one typed log.

    A file missing a required column is rejected entirely. Records with extra fields or invalid
    values are rejected individually. With ``strict``, any rejection fails the load and leaves the
    previously loaded data unchanged.
    """
    require_destination_outside_source(spark, source, destination)
    loaded_log = LoadedLog(spark, destination)
    loaded_log.replace(
        parse_documents(read_documents(spark, source), log_format), strict
    )
    return loaded_log


def load_text_records(
    records: DataFrame, destination: str, strict: bool = False
) -> LoadedLog:
    """Cast and load records that already have the fifteen log columns as strings."""
    typed_df = cast_fields(
        repartition_small_input(records).withColumn("original", F.struct(*LOG_COLUMNS))
    )
    reason = bad_values_reason()
    original = F.when(reason.isNotNull(), F.col("original"))
    loaded_log = LoadedLog(records.sparkSession, destination)
    loaded_log.replace(
        typed_df.withColumns({"reason": reason, "original": original}), strict
    )
    return loaded_log
