"""Publish a table as CSV for a BI tool."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promptmill.scaling.skew import estimate_size_bytes, shuffle_partition_count
from promptmill.sources.folder import Folder, escape_glob

# Part numbers are padded to five digits. With more files, name order would not match row order.
_MAX_PART_FILES = 100_000
_LOG_BYTES_WORTH_A_FILE = 256 * 1024

_CURRENT_DIR = "current"
_SCHEMA = "_SCHEMA.json"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def output_file_count(log_df: DataFrame) -> int:
    """Return the number of output files for an export with one row per row of ``log_df``."""
    target_count = estimate_size_bytes(log_df) // _LOG_BYTES_WORTH_A_FILE + 1
    return min(
        target_count, shuffle_partition_count(log_df.sparkSession), _MAX_PART_FILES
    )


class CsvExport:
    """CSV files with headers in the destination's ``current`` directory, for a BI tool to read.

    Reading the files in name order preserves row order. Each export is written to a hidden staging
    directory and swapped in once complete. The previous export is kept as ``_replaced-...``;
    nothing is ever deleted. An interrupted job is safe to rerun.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self._folder = Folder(spark, destination)
        self.path = f"{self._folder.path}/{_CURRENT_DIR}"

    def publish(self, df: DataFrame) -> str:
        """Replace the contents of :attr:`path` with ``df`` and return that path."""
        target_exists = Folder(self.spark, self.path).exists()
        if target_exists and self._schema() is None:
            raise FileExistsError(
                f"{self.path} holds something other than an earlier export"
            )
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_dir = f"_draft-{run_id}"
        df.write.options(**_CSV_OPTIONS).csv(f"{self._folder.path}/{staging_dir}")
        self._folder.write_text(f"{staging_dir}/{_SCHEMA}", df.schema.json())
        if target_exists:
            self._folder.rename(_CURRENT_DIR, f"_replaced-{run_id}")
        self._folder.rename(staging_dir, _CURRENT_DIR)
        return self.path

    def read(self) -> DataFrame:
        """Read the current export. Empty fields become '' in string columns and null elsewhere."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return read_exported(self.spark, self.path, schema)

    def _schema(self) -> StructType | None:
        schema_json = self._folder.read_text(f"{_CURRENT_DIR}/{_SCHEMA}")
        return (
            None
            if schema_json is None
            else StructType.fromJson(json.loads(schema_json))
        )


def read_exported(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all CSV files at ``path`` as an external tool would."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(escape_glob(path))
        .fillna("")
    )
