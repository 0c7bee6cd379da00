"""Validate CSV log exports, checking each file's header and each record's fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.schema import LOG_COLUMNS, REQUIRED_COLUMNS
from promptmill.sources.csv_syntax import (
    is_well_formed,
    parse_record,
    parsed_values,
    split_fields,
    split_records,
    unquote,
)
from promptmill.sources.fields import (
    DEFAULT_LOG_FORMAT,
    LogFormat,
    bad_values_reason,
    cast_fields,
)

_FILE_AUDIT_COLUMNS = ("status", "missing_columns", "unknown_columns")


def validate_documents(
    documents: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Return one row per record in ``csv_text``, or one with a null ``record`` if it has none.

    Other columns of ``documents`` are passed through. Adds the file's ``status``,
    ``missing_columns`` and ``unknown_columns``, the raw ``record``, the typed log columns,
    and the rejection ``reason``, which is null for valid records.
    """
    passthrough_columns = [name for name in documents.columns if name != "csv_text"]
    records = _validate_headers(documents).select(
        *passthrough_columns,
        *_FILE_AUDIT_COLUMNS,
        "width",
        "positions",
        F.explode_outer("body").alias("record"),
    )
    record, parsed = F.col("record"), F.col("parsed")
    values = F.coalesce(F.transform("written", unquote), parsed_values(parsed))
    untyped_records = (
        records.withColumn("parsed", parse_record(record, F.col("width")))
        .withColumn("written", F.when(~is_well_formed(parsed), split_fields(record)))
        .withColumn(
            "split", F.struct(values.alias("fields"), _layout_error().alias("fault"))
        )
        # The generator blocks filter pushdown, which would re-parse for every field a filter uses.
        .select(
            *passthrough_columns,
            *_FILE_AUDIT_COLUMNS,
            "record",
            "positions",
            F.inline(F.array("split")),
        )
        .select(
            *passthrough_columns,
            *_FILE_AUDIT_COLUMNS,
            "record",
            F.col("fault").alias("layout_fault"),
            *(
                F.expr(f"get(fields, positions[{i}]) AS {name}")
                for i, name in enumerate(LOG_COLUMNS)
            ),
        )
    )
    return (
        cast_fields(untyped_records, log_format)
        .withColumn("reason", F.coalesce("layout_fault", bad_values_reason()))
        .drop("layout_fault", "bad_columns")
    )


def _validate_headers(documents: DataFrame) -> DataFrame:
    header = F.col("header")
    known_columns = F.lit(list(LOG_COLUMNS))
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)
    status = F.when(header.isNull(), "empty").when(
        F.size(missing_columns) > 0, "missing_columns"
    )
    return (
        documents.withColumn("records", split_records(F.col("csv_text")))
        .withColumn("header", F.transform(split_fields(F.get("records", 0)), unquote))
        .withColumns(
            {
                "status": status.otherwise("loaded"),
                "missing_columns": _join_sorted_names(missing_columns),
                "unknown_columns": _join_sorted_names(
                    F.array_except(header, known_columns)
                ),
                "width": F.size(header),
                "positions": F.transform(
                    known_columns,
                    lambda name: (F.array_position(header, name) - 1).cast("int"),
                ),
                "body": F.slice("records", 2, F.size("records")),
            }
        )
    )


def _join_sorted_names(names: Column) -> Column:
    return F.concat_ws(",", F.sort_array(names))


def _layout_error() -> Column:
    """Return the reason a record cannot be split into log fields, or null if it can."""
    status = F.col("status")
    return (
        F.when(status == "empty", "empty_file")
        .when(status != "loaded", F.concat_ws(": ", status, "missing_columns"))
        .when(F.array_join("written", ",") != F.col("record"), "unclosed_quote")
        .when(F.size("written") > F.col("width"), "surplus_fields")
    )


def parse_documents(
    documents: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Parse ``documents`` into typed records, with ``reason`` and ``original`` set if rejected.

    A rejected file with no records produces one row with a null ``original``.
    """
    return (
        validate_documents(documents, log_format)
        .filter("record IS NOT NULL OR status <> 'loaded'")
        .withColumn("original", F.when(F.isnotnull("reason"), F.col("record")))
        .drop("record", *_FILE_AUDIT_COLUMNS)
    )


def audit_files(
    documents: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Return each file's header status and its total, accepted and rejected record counts."""
    file_columns = [name for name in documents.columns if name != "csv_text"]
    record_count = F.count("record")
    accepted_count = F.count_if(F.isnotnull("record") & F.isnull("reason"))
    return (
        validate_documents(documents, log_format)
        .groupBy(*file_columns, *_FILE_AUDIT_COLUMNS)
        .agg(
            record_count.alias("record_count"),
            accepted_count.alias("accepted_records"),
            (record_count - accepted_count).alias("rejected_records"),
        )
    )
