"""Output formatting for BI tools. Apply it last, so that flags and groupings use the raw values."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from promptmill.functions.numeric import null_if_nan, round_scaled
from promptmill.functions.text import clean_label
from promptmill.scaling.codegen import without_codegen
from promptmill.schema import DASHBOARD_COLUMNS, columns_of_type


def select_available(
    df: DataFrame, columns: Sequence[str] = DASHBOARD_COLUMNS
) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    available = set(df.columns)
    return df.select(*(name for name in columns if name in available))


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and replace nulls with empty strings."""
    string_columns = columns_of_type(df, StringType)
    normalized = {name: clean_label(name) for name in string_columns}
    return df.withColumns(
        normalized
        | {name: without_codegen(normalized[name]) for name in string_columns[:1]}
    )


def round_doubles(df: DataFrame, skip_rounding: Collection[str] = ()) -> DataFrame:
    """Round double columns not in ``skip_rounding`` to three decimals, converting NaN to null."""
    double_columns = [
        name for name in columns_of_type(df, DoubleType) if name not in skip_rounding
    ]
    return df.withColumns(
        {name: round_scaled(null_if_nan(name), 3) for name in double_columns}
    )


def tidy(df: DataFrame, skip_rounding: Collection[str] = ()) -> DataFrame:
    """Normalize string columns and round double columns."""
    return round_doubles(normalize_strings(df), skip_rounding)
