"""The persisted prompt log table, with upserts for new prompts, resends and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.clock import month_start
from promptmill.operators.cleaning import nan_to_null
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.schema import FEED_SCHEMA, LOG_COLUMNS, require_columns
from promptmill.sources.store import KeyedTable, VersionedTable

# Sort key for deliveries: the latest delivery has the highest values in these columns.
DELIVERY_ORDER = ("received_at", "delivery_id")


def get_latest_deliveries(deliveries: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest full row per prompt id, with partial aggregation before the shuffle."""
    value_columns = [name for name in deliveries.columns if name != "prompt_id"]
    latest = F.max_by(
        F.struct(*value_columns), F.struct(*DELIVERY_ORDER, *tie_breakers)
    )
    return (
        deliveries.groupBy("prompt_id")
        .agg(latest.alias("row"))
        .select("prompt_id", "row.*")
    )


class StoredLog:
    """The log table, partitioned by ``month``, and a quarantine for deliveries with no prompt id.

    Each merged row records its delivery and is overwritten only by a later one. Merges are
    therefore idempotent and independent of how deliveries are batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{path}/prompts", ["prompt_id"], partition_by=["month"]
        )
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["delivery_id"])
        self.footprints = VersionedTable(spark, f"{path}/footprints")

    def store(self, log: DataFrame) -> None:
        """Initialize the table from ``log``. Rows, including duplicates, are kept until replaced."""
        require_columns(log, LOG_COLUMNS)
        if self.table.latest() is not None:
            raise FileExistsError(f"A log is already stored at {self.table.path}")
        null_delivery_columns = {
            n: F.lit(None).cast(FEED_SCHEMA[n].dataType) for n in DELIVERY_ORDER
        }
        self.table.replace(
            _to_storage_schema(log.withColumns(null_delivery_columns)).hint(
                "rebalance", "month"
            )
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert one batch. Only changed rows are written, regardless of the log's size."""
        require_columns(deliveries, FEED_SCHEMA.names)
        has_id = F.isnotnull("prompt_id")
        invalid = deliveries.filter(~has_id).withColumn("reason", F.lit("no_prompt_id"))
        self.quarantine.upsert(invalid)

        incoming = deliveries.filter(has_id)
        tracking_columns = ["user_id", F.to_date("timestamp").alias("date")]
        existing = self.table.lookup(incoming).select(
            "prompt_id", *DELIVERY_ORDER, *tracking_columns
        )
        existing = materialize_as_parquet(existing, "stored-rivals")
        # Record affected keys first: if the merge then fails, views only recompute extra rows.
        affected_keys = (
            incoming.select(*tracking_columns)
            .union(existing.select("user_id", "date"))
            .distinct()
        )
        self.footprints.append(
            affected_keys.withColumn("log_version", F.lit(self.version() + 1))
        )
        self.footprints.compact_if_due()

        existing_deliveries = existing.filter(F.isnotnull("delivery_id")).select(
            "prompt_id", *DELIVERY_ORDER, F.lit(True).alias("is_stored")
        )
        candidates = incoming.unionByName(existing_deliveries, allowMissingColumns=True)
        upserts = get_latest_deliveries(candidates, "is_stored").filter(
            F.isnull("is_stored")
        )
        self.table.upsert(_to_storage_schema(upserts))

    def version(self) -> int:
        """Return the current table version, which increases with every change."""
        latest = self.table.latest()
        if latest is None:
            raise FileNotFoundError(f"No log is stored at {self.table.path}")
        return latest.number

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the log columns plus ``received_at``, ``delivery_id`` and ``month``."""
        return self.table.read(as_of)

    def merged_rows(self, after_version: int, as_of: int) -> DataFrame:
        """Return the rows of version ``as_of`` that were upserted after ``after_version``."""
        return self.table.upserted(after_version, as_of)

    def touched(self, after_version: int, as_of: int) -> DataFrame:
        """Return the ``user_id`` and ``date`` pairs affected by merges between two versions.

        This covers both incoming deliveries and the existing rows they matched. The pairs are
        recorded at merge time, so the log itself isn't scanned.
        """
        if self.footprints.latest() is None:
            return self.spark.createDataFrame([], "user_id string, date date")
        affected_keys = self.footprints.read().filter(
            F.col("log_version").between(after_version + 1, as_of)
        )
        return affected_keys.drop("log_version")


def _to_storage_schema(df: DataFrame) -> DataFrame:
    month = month_start("timestamp").alias("month")
    return nan_to_null(df.select(*LOG_COLUMNS, *DELIVERY_ORDER, month))
