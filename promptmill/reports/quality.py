"""Data quality checks on the raw log and feed, before any cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from promptmill.functions.clock import minutes
from promptmill.functions.numeric import null_if_nan
from promptmill.functions.outcomes import success_rate
from promptmill.functions.text import strip
from promptmill.operators.cleaning import nan_to_null
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join, repartition_small_input

# Inclusive upper bounds, in minutes, of the delivery delay buckets.
DELAY_BUCKET_MINUTES = (1, 5, 15, 60, 120, 360, 24 * 60, 7 * 24 * 60)


def column_profile(df: DataFrame) -> DataFrame:
    """Count missing, blank and whitespace-padded rows and exact distinct values per column.

    All columns are counted in one scan and one shuffle, and each distinct value is inspected once.
    """
    exploded_values = F.posexplode(
        F.array(*map(_to_canonical_string, df.schema))
    ).alias("position", "value")
    value = F.col("value")
    stripped = F.col("stripped")
    count_conditions = {
        "total_rows": F.lit(True),
        "missing_rows": value.isNull(),
        "blank_rows": stripped == "",
        "padded_rows": (stripped != "") & (stripped != value),
    }
    profile_df = (
        repartition_small_input(df)
        .select(exploded_values)
        .groupBy("position", "value")
        .count()
        .withColumn("stripped", strip("value"))
        .groupBy("position")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_values"),
        )
    )
    column_names_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    return (
        column_names_df.join(profile_df, "position", "left").drop("position").fillna(0)
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal.

    Adding zero normalizes -0.0 to 0.0.
    """
    if isinstance(field.dataType, DoubleType):
        return (null_if_nan(field.name) + 0.0).cast("string")
    return F.col(field.name).cast("string")


def repeated_ids(log_df: DataFrame) -> DataFrame:
    """Find duplicate prompt IDs and the columns in which their rows differ.

    Duplicates are detected from the ID column alone, so full rows are compared only for those IDs.
    """
    with_id_df = log_df.filter(F.isnotnull("prompt_id"))
    id_counts_df = with_id_df.groupBy("prompt_id").count()
    duplicate_ids_df = materialize_as_parquet(
        id_counts_df.filter("count > 1").drop("count"), "repeated-ids"
    )
    distinct_rows_df = (
        salted_join(
            nan_to_null(with_id_df), duplicate_ids_df, ["prompt_id"], "left_semi"
        )
        .groupBy(*log_df.columns)
        .count()
    )
    differing_columns = [
        F.when(_has_multiple_values(name), name) for name in sorted(log_df.columns)
    ]
    return distinct_rows_df.groupBy("prompt_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def _has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    return (F.min(col_name) != F.max(col_name)) | F.count(col_name).between(
        1, F.count("*") - 1
    )


def delivery_delays(feed_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bucket deliveries by the delay from event time to arrival, to help choose a watermark.

    ``covered_share`` is the share of all deliveries that arrive within ``up_to_minutes``. If
    ``success_rate`` differs between buckets, dropping late data biases the streaming metrics.
    """
    delay = F.col("received_at") - F.col("timestamp")
    delay_bucket = F.coalesce(
        *(
            F.when(delay.between(minutes(0), minutes(n)), n)
            for n in DELAY_BUCKET_MINUTES
        )
    )
    arrival_status = (
        F.when(delay.isNull(), "no timestamp")
        .when(delay < minutes(0), "before its timestamp")
        .when(F.isnull("up_to_minutes"), "later than any band")
        .otherwise("within band")
    )
    buckets_df = (
        feed_df.withColumn("up_to_minutes", delay_bucket)
        .groupBy(arrival_status.alias("arrival"), "up_to_minutes")
        .agg(
            F.count("*").alias("deliveries"), success_rate(rules).alias("success_rate")
        )
    )
    # Unpartitioned windows are safe here because there is only one row per bucket.
    total_deliveries = F.sum("deliveries").over(Window.partitionBy())
    cumulative_deliveries = F.sum("deliveries").over(
        Window.orderBy(F.asc_nulls_last("up_to_minutes"))
    )
    return buckets_df.withColumns(
        {
            "delivery_share": F.col("deliveries") / total_deliveries,
            "covered_share": F.when(
                F.isnotnull("up_to_minutes"), cumulative_deliveries / total_deliveries
            ),
        }
    )
