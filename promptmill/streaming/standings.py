"""Live tables for the A/B test verdict and user types, which accept arbitrarily late deliveries.

Earlier deliveries are tracked in keyed streaming state, so the cost of a micro-batch scales with
its size rather than with the history. Every write records its batch ID, which makes retries
idempotent: a replayed batch computes the same result and commits only the missing writes.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from promptmill.functions.labels import user_type
from promptmill.operators.cleaning import (
    fill_ratings_with,
    filter_known_users,
    nan_to_null,
)
from promptmill.operators.versions import VERDICT_COLUMNS, add_verdict, arm_totals
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.quantiles import median_of_counts
from promptmill.sources.folder import UNLIMITED_FILE_AGE_OPTIONS, escape_glob
from promptmill.sources.store import KeyedTable, VersionedTable
from promptmill.streaming.job import StreamJob


@contextmanager
def _materialized_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a micro-batch, so its state commits even if all writes are skipped."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def _outcome_changelog(deliveries_df: DataFrame) -> DataFrame:
    """Convert a stream of deliveries into a changelog of prompt counts per outcome.

    The input columns are ``prompt_id``, ``arrival``, ``delivery_id`` and ``outcome``. The state
    holds each prompt's latest delivery. A newer delivery emits a retraction (-1) for the previous
    ``outcome`` and +1 for its own. Deliveries are deduplicated before the shuffle so that a hot
    ``prompt_id`` does not cause skew.
    """

    def keep_latest_per_prompt(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_batch = batch.sort_values(["arrival", "delivery_id"])
            yield sorted_batch.drop_duplicates("prompt_id", keep="last")

    def update_prompt_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(tuple(row[1:]) for batch in batches for row in batch.to_numpy())
        previous = state.getOption
        if previous is None or latest > previous:
            state.update(latest)
            retractions = [] if previous is None else [(previous[-1], -1)]
            yield pd.DataFrame(
                [(latest[-1], 1), *retractions], columns=["outcome", "prompts"]
            )

    return (
        deliveries_df.mapInPandas(keep_latest_per_prompt, deliveries_df.schema)
        .groupBy("prompt_id")
        .applyInPandasWithState(
            update_prompt_state,
            outputStructType="outcome string, prompts long",
            stateStructType=deliveries_df.drop("prompt_id").schema,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` shuffles every input row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class LiveVerdict(StreamJob):
    """Publishes the A/B test verdict after every micro-batch, using each prompt's latest delivery.

    The verdict is computed from a small table of outcome counts, in which a correction retracts
    the prompt's previous outcome.
    """

    _OUTCOME = ("prompt_version", "completion_status", "feedback_rating")

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.tally = VersionedTable(spark, f"{folder}/tally")
        self.verdict = VersionedTable(spark, f"{folder}/verdict")

    def read(self) -> DataFrame:
        return self.verdict.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        outcome = F.struct(*self._OUTCOME)
        deliveries_df = nan_to_null(stream.where(F.isnotnull("prompt_id"))).select(
            "prompt_id",
            F.expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at) arrival"
            ),
            "delivery_id",
            F.to_json(outcome).alias("outcome"),
        )
        changes_df = (
            _outcome_changelog(deliveries_df)
            .withColumn(
                "outcome", F.from_json("outcome", stream.select(*self._OUTCOME).schema)
            )
            .select("outcome.*", "prompts")
        )
        return {
            "verdict": changes_df.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, changes_df: DataFrame, batch_id: int) -> None:
        with _materialized_batch(changes_df):
            self.tally.replace(self._recount(changes_df), batch_id)
        self.verdict.replace(self._compare(self.tally.read()), batch_id)

    def _recount(self, changes_df: DataFrame) -> DataFrame:
        if self.tally.latest():
            changes_df = changes_df.unionByName(self.tally.read())
        counts_df = changes_df.groupBy(*self._OUTCOME).agg(
            F.sum("prompts").alias("prompts")
        )
        return counts_df.where("prompts > 0")

    def _compare(self, outcome_counts_df: DataFrame) -> DataFrame:
        rating_counts_df = (
            outcome_counts_df.where(F.isnotnull("feedback_rating"))
            .groupBy(F.col("feedback_rating").alias("value"))
            .agg(F.sum("prompts").alias("count"))
        )
        imputed_df = fill_ratings_with(
            outcome_counts_df, median_of_counts(rating_counts_df)
        )
        totals_df = arm_totals(imputed_df, rules=self.rules, weight=F.col("prompts"))
        return add_verdict(totals_df).select(
            "v1_prompts", "v2_prompts", *VERDICT_COLUMNS
        )


class LiveUserTypes(StreamJob):
    """Maintains a table of each user's distinct prompt count, user type and last activity.

    The first micro-batch seeds the streaming state with the historical log's (user, prompt) pairs.
    Later batches read no tables and upsert only the users they contain.
    """

    _PAIR = ["user_id", "prompt_id"]

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.users = KeyedTable(spark, f"{folder}/users", ["user_id"])
        self.history = VersionedTable(spark, f"{folder}/history")

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the history and user tables from ``history_df``, unless they already exist."""
        if self.history.latest() is None:
            last_seen = F.max("timestamp").alias("timestamp")
            self.history.replace(
                filter_known_users(history_df).groupBy(*self._PAIR).agg(last_seen)
            )
        if self.users.latest() is None:
            pairs_df = self._as_initial(self.history.read())
            self.users.replace(
                self._profiles(pairs_df.withColumn("gained", F.col("initial")))
            )

    def read(self) -> DataFrame:
        return self.users.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reader = self.spark.readStream.schema(self.history.read().schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        history_df = self._as_initial(
            reader.parquet(escape_glob(self.history.latest().path))
        )
        events_df = history_df.unionByName(
            filter_known_users(stream).select(*self._PAIR, "timestamp"),
            allowMissingColumns=True,
        )
        distinct_pairs_df = _deduplicate_within_partitions(
            events_df.select(*self._PAIR).dropna()
        ).dropDuplicates()
        increments_df = distinct_pairs_df.withColumn("gained", F.lit(1))
        users_df = self._profiles(
            events_df.unionByName(increments_df, allowMissingColumns=True)
        )
        return {
            "users": users_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def _upsert(self, users_df: DataFrame, batch_id: int) -> None:
        with _materialized_batch(users_df):
            self.users.upsert(users_df, batch_id)

    @staticmethod
    def _as_initial(pairs_df: DataFrame) -> DataFrame:
        return pairs_df.withColumn("initial", F.isnotnull("prompt_id").cast("int"))

    def _profiles(self, events_df: DataFrame) -> DataFrame:
        prompt_count = F.zeroifnull(F.sum("gained"))
        initial_count = F.sum("initial")
        return events_df.groupBy("user_id").agg(
            prompt_count.alias("prompt_count"),
            user_type(prompt_count, self.rules).alias("user_type"),
            F.when(
                initial_count.isNotNull(), user_type(initial_count, self.rules)
            ).alias("initial_user_type"),
            F.max("timestamp").alias("last_seen"),
        )
