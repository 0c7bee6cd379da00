"""Missing-value imputation and text normalisation for the prompt log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from promptmill.functions.numeric import null_if_nan
from promptmill.functions.text import clean_text
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.quantiles import median_of_counts, value_counts
from promptmill.scaling.skew import repartition_small_input
from promptmill.schema import columns_of_type


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    return table.withColumns(
        {name: null_if_nan(name) for name in columns_of_type(table, DoubleType)}
    )


def fill_texts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace a missing prompt with '' and a missing error description with 'No Error'."""
    return log.fillna(
        {"prompt_text": "", "error_description": rules.no_error_description}
    )


def median_rating(log: DataFrame) -> float | None:
    """Return the exact median rating, or None if there are no ratings. Scans only that column."""
    return median_of_counts(value_counts(log, [], null_if_nan("feedback_rating")))


def fill_ratings_with(log: DataFrame, rating: float | None) -> DataFrame:
    """Replace null and NaN ratings with ``rating``."""
    return log.withColumn(
        "feedback_rating", F.coalesce(null_if_nan("feedback_rating"), F.lit(rating))
    )


def fill_ratings(log: DataFrame) -> DataFrame:
    """Replace missing ratings with the median of ``log``. Call this before filtering rows."""
    return fill_ratings_with(log, median_rating(log))


def add_clean_text(log: DataFrame) -> DataFrame:
    """Add ``prompt_text_clean``, the normalised text used for metrics, search and comparison."""
    return repartition_small_input(log).withColumn(
        "prompt_text_clean", clean_text("prompt_text")
    )


def fill_missing(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace NaN with null, then fill missing texts and ratings."""
    return fill_ratings(fill_texts(nan_to_null(log), rules))


def clean_log(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the full cleaning stage. It is idempotent and drops no rows."""
    return add_clean_text(fill_missing(log, rules))


def filter_known_users(log: DataFrame) -> DataFrame:
    """Keep the prompts with a non-null ``user_id``."""
    return log.filter(F.isnotnull("user_id"))


def filter_timestamped(log: DataFrame) -> DataFrame:
    """Keep the prompts with a non-null ``timestamp``."""
    return log.filter(F.isnotnull("timestamp"))


def filter_sessionizable(log: DataFrame) -> DataFrame:
    """Keep the prompts that have the ``user_id`` and ``timestamp`` needed for sessionization."""
    return filter_timestamped(filter_known_users(log))
