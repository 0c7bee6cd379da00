"""Queries that run the load jobs on the input tables, writing output to scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.scaling.scratch import create_scratch_dir
from promptmill.scaling.skew import repartition_small_input
from promptmill.schema import LOG_COLUMNS
from promptmill.sources.csv_logs import audit_files
from promptmill.sources.csv_text import split_large_texts
from promptmill.sources.loading import load_csv_logs, load_text_records
from promptmill.sources.replay import unpack_files, with_file_ids
from promptmill.sources.tables import read_table


def csv_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the archived CSV exports to a landing directory and load them into one typed log."""
    landing_dir = create_scratch_dir(spark, "landing")
    unpack_files(read_table(spark, tables_dir, "prompt_log_files"), landing_dir)
    return with_file_ids(
        load_csv_logs(spark, landing_dir, create_scratch_dir(spark, "log")).accepted()
    )


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the missing header columns and record outcomes for each archived CSV export."""
    archive_df = read_table(spark, tables_dir, "prompt_log_files")
    documents_df = split_large_texts(
        archive_df.select("file_id", "file_name", "csv_text")
    )
    return audit_files(repartition_small_input(documents_df))


def typed_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast and store the text records, and return each with any columns that failed to parse."""
    raw_df = read_table(spark, tables_dir, "prompt_log_raw")
    loaded_log = load_text_records(raw_df, create_scratch_dir(spark, "log"))
    return loaded_log.table.read().select("record_id", *LOG_COLUMNS, "bad_columns")
