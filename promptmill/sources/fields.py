"""Cast the string fields of log records to typed values and flag those that fail to parse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from promptmill.scaling.codegen import without_codegen
from promptmill.schema import LOG_COLUMNS, LOG_SCHEMA, require_columns

# Strings that spreadsheets and data tools use to represent null.
NULL_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted formats for each type. Spark's casts alone would also accept "1d", "yes" or "2024".
_TYPE_PATTERNS = {
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    BooleanType(): r"(?i:true|false|1|0)",
    TimestampNTZType(): (
        r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
    ),
}
_LOCAL_DATETIME_PATTERN = r"^.{10}(?:.{9}(?:\.\d{1,6})?)?"

_NON_NULLABLE_COLUMNS = ("is_premium_user",)


@dataclass(frozen=True)
class LogFormat:
    """Parsing options for sources that don't use ISO 8601 timestamps or numeric prompt IDs.

    ``time_pattern`` is a Spark datetime pattern. If ``text_ids`` is set, prompt IDs stay strings.
    """

    time_pattern: str | None = None
    text_ids: bool = False


DEFAULT_LOG_FORMAT = LogFormat()


def parse_field(text: Column | str, data_type: DataType) -> Column:
    """Trim ``text`` and cast it to ``data_type``, returning null if it is invalid.

    Timestamps keep their local time: any UTC offset is dropped and fractional seconds are
    truncated to microseconds.
    """
    trimmed = F.trim(text)
    value = trimmed
    if isinstance(data_type, TimestampNTZType):
        value = F.regexp_extract(trimmed, _LOCAL_DATETIME_PATTERN, 0)
    return F.when(
        trimmed.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"),
        value.try_cast(data_type),
    )


def cast_fields(
    records: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Cast the 15 log columns of ``records`` to their schema types and add ``bad_columns``.

    A value that fails to parse becomes null and its column is listed in ``bad_columns``, which is
    '' for a valid record.
    """
    require_columns(records, LOG_COLUMNS)
    null_tokens = ", ".join(f"'{token}'" for token in NULL_VALUE_TOKENS)
    normalized = {
        name: F.expr(f"if({name} IN ({null_tokens}), NULL, {name})")
        for name in LOG_COLUMNS
    }
    parsed = {
        f.name: parse_field(f.name, f.dataType)
        for f in LOG_SCHEMA
        if f.dataType in _TYPE_PATTERNS
    }
    if log_format.time_pattern is not None:
        parsed["timestamp"] = _parse_time(F.trim("timestamp"), log_format.time_pattern)
    if log_format.text_ids:
        del parsed["prompt_id"]

    invalid_columns = []
    for name in sorted(parsed):
        is_null = F.isnull(f"_typed_{name}")
        is_invalid = (
            is_null if name in _NON_NULLABLE_COLUMNS else is_null & F.isnotnull(name)
        )
        invalid_columns.append(F.when(is_invalid, name))
    typed_columns = {name: F.col(f"_typed_{name}") for name in parsed}
    return (
        records.withColumns(
            normalized | {"prompt_id": without_codegen(normalized["prompt_id"])}
        )
        .withColumns({f"_typed_{name}": value for name, value in parsed.items()})
        .withColumns(
            {**typed_columns, "bad_columns": F.concat_ws(",", *invalid_columns)}
        )
        .select(*records.columns, "bad_columns")
    )


def _parse_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp with ``pattern``, returning null if it is invalid.

    Uses ``from_json`` because ``to_timestamp_ntz`` has no ``try_`` variant.
    """
    json_text = F.to_json(F.struct(text.alias("time")))
    return F.from_json(
        json_text, "time timestamp_ntz", {"timestampNTZFormat": pattern}
    )["time"]


def bad_values_reason() -> Column:
    """Return the rejection reason for a row from :func:`cast_fields`, or null if it is valid."""
    return F.concat(F.lit("bad_values: "), F.nullif("bad_columns", F.lit("")))
