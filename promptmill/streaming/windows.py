"""Streaming event-time window aggregations: hourly KPIs, failure alerts and sessions.

A delivery is on time if it is received within two hours of its prompt, and not before it. The check
is per row, so it is independent of micro-batch boundaries, and clock skew can't advance the
watermark. As long as deliveries arrive in ``received_at`` order, the watermark never drops an
on-time row: it only evicts state. All other deliveries are routed to a side table.
"""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promptmill.functions.clock import (
    ntz_to_utc,
    utc_to_ntz,
    minutes,
    timestamp_ntz_lit,
)
from promptmill.functions.labels import session_type
from promptmill.functions.numeric import holds, null_if_nan
from promptmill.functions.outcomes import is_slow_response, is_success, success_rate
from promptmill.operators.cleaning import filter_known_users
from promptmill.operators.sessions import session_duration
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.sources.folder import Folder
from promptmill.sources.store import KeyedTable
from promptmill.streaming.job import StreamJob

MAX_DELAY_MINUTES = 120
END_OF_FEED = datetime(9999, 1, 1)


class WindowJob(StreamJob):
    """Aggregates on-time deliveries by ``event_time`` and routes the rest to a side table."""

    max_delay_minutes = MAX_DELAY_MINUTES

    def set_aside(self) -> DataFrame:
        """Return the deliveries that failed the on-time check."""
        return self._appended("set_aside")

    @abstractmethod
    def _result_writer(self, on_time_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that aggregates on-time deliveries and stores the result."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        received_at = F.col("received_at")
        earliest_allowed = received_at - minutes(self.max_delay_minutes)
        is_on_time = holds(F.col("timestamp").between(earliest_allowed, received_at))
        return {
            "result": self._result_writer(stream.filter(is_on_time)),
            "set_aside": self._append_to("set_aside", stream.filter(~is_on_time)),
        }

    def _with_event_time(self, deliveries: DataFrame) -> DataFrame:
        # The extra second keeps a window open for a delivery with exactly the maximum delay.
        watermark_delay = f"{self.max_delay_minutes} minutes 1 second"
        events = deliveries.withColumn("event_time", ntz_to_utc(F.col("timestamp")))
        return events.withWatermark("event_time", watermark_delay)


class HourlyKpis(WindowJob):
    """Volume, success, latency and rating per hour and prompt version, upserted each batch."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", ["hour_start", "prompt_version"]
        )

    def read(self) -> DataFrame:
        return self.hours.read()

    def _result_writer(self, on_time_df: DataFrame) -> DataStreamWriter:
        hourly_kpis = (
            self._with_event_time(on_time_df)
            .groupBy(F.window("event_time", "1 hour"), "prompt_version")
            .agg(
                F.count("*").alias("prompts"),
                success_rate(self.rules).alias("success_rate"),
                F.count_if(is_slow_response(self.rules)).alias("slow_responses"),
                F.avg(null_if_nan("response_time")).alias("avg_response_time"),
                F.avg(null_if_nan("feedback_rating")).alias("avg_given_rating"),
            )
            .select(utc_to_ntz("window.start").alias("hour_start"), "*")
            .drop("window")
        )
        return hourly_kpis.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.hours.has_reached(batch_id):
            # A replayed batch must still be evaluated, or Spark doesn't commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.hours.upsert(batch_df, batch_id)


class FinalizedWindowJob(WindowJob):
    """Appends each window once, when no on-time delivery can change it any more."""

    def read(self) -> DataFrame:
        return self._appended("closed")

    def declare_complete(self, until: datetime = END_OF_FEED) -> None:
        """Mark the feed as complete for deliveries received up to ``until`` (default: all).

        Otherwise only later deliveries advance the watermark, so the last windows of a paused or
        finished feed would never close. If the stream is rate-limited, let it catch up first.
        """
        marker = timestamp_ntz_lit(until).alias("timestamp")
        self.spark.range(1, numPartitions=1).select(marker).write.parquet(
            self._marks, mode="append"
        )

    @abstractmethod
    def _closed_windows(self, events: DataFrame) -> DataFrame:
        """Aggregate ``events``. Rows with a null ``delivery_id`` only advance the watermark."""

    @property
    def _marks(self) -> str:
        return f"{self.folder}/complete_until"

    def _counted(self, on_time_df: DataFrame) -> DataFrame:
        return on_time_df

    def _result_writer(self, on_time_df: DataFrame) -> DataStreamWriter:
        Folder(self.spark, self._marks).create()
        markers = self.spark.readStream.schema("timestamp timestamp_ntz").parquet(
            self._marks
        )
        events = self._counted(on_time_df).unionByName(
            markers, allowMissingColumns=True
        )
        return self._append_to(
            "closed", self._closed_windows(self._with_event_time(events))
        )

    def _successes(self) -> Column:
        return F.count_if(is_success(self.rules))


class FailureAlerts(FinalizedWindowJob):
    """Alerts on one-hour windows (15-minute slide) that reach the volume and failure thresholds."""

    min_prompts = 5
    min_failure_rate = 0.5

    def _closed_windows(self, events: DataFrame) -> DataFrame:
        prompt_count = F.count("delivery_id")
        return (
            events.groupBy(F.window("event_time", "60 minutes", "15 minutes"))
            .agg(
                prompt_count.alias("prompts"),
                (prompt_count - self._successes()).alias("failures"),
            )
            .select(
                utc_to_ntz("window.start").alias("window_start"),
                utc_to_ntz("window.end").alias("window_end"),
                "prompts",
                "failures",
                F.try_divide("failures", "prompts").alias("failure_rate"),
            )
            .filter(F.col("prompts") >= self.min_prompts)
            .filter(F.col("failure_rate") >= self.min_failure_rate)
        )


class LiveSessions(FinalizedWindowJob):
    """Sessionizes prompts per user. An out-of-order prompt merges the open sessions it bridges."""

    def _counted(self, on_time_df: DataFrame) -> DataFrame:
        return filter_known_users(on_time_df)

    def _closed_windows(self, events: DataFrame) -> DataFrame:
        session_gap = f"{self.rules.session_gap_minutes} minutes"
        return (
            events.groupBy("user_id", F.session_window("event_time", session_gap))
            .agg(
                F.min("timestamp").alias("session_start"),
                F.max("timestamp").alias("session_end"),
                F.count("delivery_id").alias("deliveries"),
                F.count("prompt_id").alias("prompts_in_session"),
                self._successes().alias("successes"),
            )
            .filter("deliveries > 0")
            .select(
                "user_id",
                "session_start",
                "session_end",
                session_duration().alias("session_duration_minutes"),
                "prompts_in_session",
                F.try_divide("successes", "deliveries").alias("session_success_rate"),
                session_type(F.col("prompts_in_session"), self.rules).alias(
                    "session_type"
                ),
            )
        )
