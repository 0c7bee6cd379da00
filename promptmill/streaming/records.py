"""Record-level streaming jobs for ingestion, enrichment and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from promptmill.operators import cleaning, features
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.schema import LOG_COLUMNS, LOG_SCHEMA, columns_of_type
from promptmill.sources.csv_logs import parse_documents
from promptmill.sources.csv_text import read_new_files, watch_folder
from promptmill.sources.fields import DEFAULT_LOG_FORMAT, LogFormat
from promptmill.sources.loading import LoadedLog, require_destination_outside_source
from promptmill.sources.store import VersionedTable
from promptmill.streaming.job import StreamJob

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class CsvIngest(StreamJob):
    """Ingests each CSV file in ``landing`` exactly once, using the same rules as the batch load.

    Producers must write each file elsewhere, then move it in under a previously unused name.
    """

    max_files_per_batch = 10_000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing: str,
        log_format: LogFormat = DEFAULT_LOG_FORMAT,
    ):
        super().__init__(spark, folder)
        require_destination_outside_source(spark, landing, folder)
        self.landing = str(landing)
        self.log_format = log_format
        self.log = LoadedLog(spark, f"{folder}/log")

    def arrivals(self) -> DataFrame:
        """Return this job's input stream, with the name and size of each new non-empty file."""
        return watch_folder(self.spark, self.landing, self.max_files_per_batch)

    def read(self) -> DataFrame:
        if self.log.table.latest() is None:
            fields = [StructField("source_file", StringType()), *LOG_SCHEMA]
            return self.spark.createDataFrame([], StructType(fields))
        return self.log.accepted()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"load": stream.writeStream.foreachBatch(self._load)}

    def _load(self, new_files_df: DataFrame, batch_id: int) -> None:
        documents_df = read_new_files(new_files_df, self.landing)
        self.log.append(parse_documents(documents_df, self.log_format), batch_id)


class PromptFeatures(StreamJob):
    """Cleans and enriches every delivery, imputing missing ratings with a precomputed median."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self._fill = VersionedTable(spark, f"{folder}/rating_fill")

    def start_from(self, history_df: DataFrame) -> None:
        """Store the median rating of ``history_df`` only once, so restarts impute the same value."""
        if self._fill.latest() is None:
            median = (
                F.lit(cleaning.median_rating(history_df)).cast("double").alias("median")
            )
            self._fill.replace(self.spark.range(1, numPartitions=1).select(median))

    def read(self) -> DataFrame:
        return self._appended("enriched")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        enriched_df = (
            stream.transform(cleaning.nan_to_null)
            .transform(cleaning.fill_texts, self.rules)
            .transform(cleaning.fill_ratings_with, self._fill.read().first()["median"])
            .transform(cleaning.add_clean_text)
            .transform(features.add_time_features, self.rules)
            .transform(features.add_text_features, self.rules)
            .transform(features.add_business_metrics, self.rules)
            .drop("prompt_text_clean")
        )
        return {"enriched": self._append_to("enriched", enriched_df)}


class DeduplicateDeliveries(StreamJob):
    """Emits each distinct log record once. Corrections differ from the original, so they are kept.

    Resends can arrive arbitrarily late, so there is no watermark; the state stores hashes rather
    than full records. Spark does not deduplicate before the shuffle, so records are first salted
    into ``lanes`` buckets and deduplicated within each. This prevents a heavily duplicated record
    from skewing a single task.
    """

    lanes = 256

    def read(self) -> DataFrame:
        return self._appended("records")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        double_cols = columns_of_type(stream, DoubleType)
        # Adding zero normalizes -0.0 to 0.0 so that equal values have the same hash.
        normalized_cols = [
            (F.col(c) + 0.0).alias(c) if c in double_cols else c for c in LOG_COLUMNS
        ]
        dedup_keys = {
            "digest": F.unhex(
                F.sha2(
                    F.to_json(
                        F.struct(*normalized_cols), _MICROSECOND_TIMESTAMP_OPTIONS
                    ),
                    256,
                )
            ),
            "lane": F.pmod(F.xxhash64("delivery_id"), F.lit(self.lanes)),
        }
        deduplicated_df = (
            cleaning.nan_to_null(stream)
            .withColumns(dedup_keys)
            .dropDuplicates(["digest", "lane"])
            .dropDuplicates(["digest"])
            .select(*LOG_COLUMNS)
        )
        return {"records": self._append_to("records", deduplicated_df)}
