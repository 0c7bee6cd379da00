"""Incrementally maintained materialized views over a stored log.

Each view records the log version it reflects. A refresh finds the changes since that version and
commits the recomputed rows together with the new version, so refreshes are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.clock import month_start
from promptmill.functions.outcomes import is_success
from promptmill.incremental.stored_log import StoredLog
from promptmill.operators.cleaning import (
    add_clean_text,
    filter_known_users,
    filter_timestamped,
)
from promptmill.operators.features import TEXT_FEATURES, add_text_features
from promptmill.operators.sessions import build_session_table
from promptmill.operators.tidy import select_available, tidy
from promptmill.plans.dashboard import enrich
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize, materialize_as_parquet
from promptmill.scaling.skew import salted_join
from promptmill.schema import LOG_COLUMNS
from promptmill.sources.store import TOMBSTONE_COLUMN, KeyedTable, VersionedTable


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots of a table with unique, non-null ``keys``.

    ``change_type`` is 'insert', 'update' or 'delete'. Deleted rows carry their previous values.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(*keys, values.alias("old"))
        .join(after.select(*keys, values.alias("new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *keys, change_type.alias("change_type"), F.coalesce(new, old).alias("row")
        )
        .select(*keys, "change_type", "row.*")
    )


class LogView(ABC):
    """Base class for materialized views derived from a :class:`StoredLog`."""

    def __init__(self, log: StoredLog, table: VersionedTable, rules: Rules):
        self.log = log
        self.table = table
        self.rules = rules

    def refresh(self) -> None:
        """Refresh incrementally, or rebuild in full if the required log history has expired."""
        version = self.log.version()
        current = self.table.latest()
        if current is None or not self.log.table.remembers(current.progress):
            self.table.replace(self._compute(self.log.read(version)), version)
        elif current.progress < version:
            self._restate(current.progress, version)

    def read(self) -> DataFrame:
        """Return a snapshot as of the last refresh, unaffected by later refreshes."""
        return self.table.read()

    @abstractmethod
    def _compute(self, prompts: DataFrame) -> DataFrame:
        """Compute the view's rows from ``prompts``."""

    @abstractmethod
    def _restate(self, after_version: int, version: int) -> None:
        """Apply the log changes after ``after_version``, up to and including ``version``."""


class DailyKpiView(LogView):
    """Daily prompt, user, success and unimputed rating KPIs. Only affected dates are replaced."""

    def __init__(self, log: StoredLog, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(log, KeyedTable(log.spark, path, ["date"]), rules)

    def _compute(self, prompts: DataFrame) -> DataFrame:
        return (
            filter_timestamped(prompts)
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(
                F.count("*").alias("prompts"),
                F.count_distinct("user_id").alias("active_users"),
                F.count_if(is_success(self.rules)).alias("successes"),
                F.count("feedback_rating").alias("rated_prompts"),
                F.avg("feedback_rating").alias("avg_given_rating"),
            )
        )

    def _restate(self, after_version: int, version: int) -> None:
        prompts = self.log.read(version)
        affected_keys = self.log.touched(after_version, version)
        date = F.to_date("timestamp")
        # Distinct dates and months are few enough to broadcast and collect.
        # Filtering on month prunes the unaffected partitions.
        dates = materialize(affected_keys.select("date").dropna().distinct())
        (months,) = dates.agg(F.collect_set(F.unix_date(month_start("date")))).first()
        affected_prompts = prompts.filter(F.unix_date("month").isin(months)).join(
            F.broadcast(dates), date == F.col("date"), "left_semi"
        )
        recomputed = dates.join(self._compute(affected_prompts), "date", "left")
        self.table.upsert(
            recomputed.withColumn(TOMBSTONE_COLUMN, F.isnull("prompts")), version
        )


class SessionView(LogView):
    """One row per session. Ratings are excluded, as any delivery can shift their imputed median.

    A late-arriving prompt can renumber all of its user's later sessions, so a refresh recomputes
    every session of the affected users and writes only those that changed.
    """

    _SOURCE_COLUMNS = ("prompt_id", "user_id", "timestamp", "completion_status")

    def __init__(self, log: StoredLog, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(log, KeyedTable(log.spark, path, ["session_id"]), rules)

    def _compute(self, prompts: DataFrame) -> DataFrame:
        unrated = prompts.withColumn("feedback_rating", F.lit(None).cast("double"))
        sessions = build_session_table(unrated, self.rules)
        return sessions.drop("session_duration_minutes", "avg_session_rating")

    def _restate(self, after_version: int, version: int) -> None:
        prompts = self.log.read(version)
        affected_keys = self.log.touched(after_version, version)
        users = materialize_as_parquet(
            filter_known_users(affected_keys).select("user_id").distinct(),
            "touched-users",
        )
        user_prompts, existing_sessions = (
            salted_join(df, users, ["user_id"], "left_semi")
            for df in (prompts.select(*self._SOURCE_COLUMNS), self.table.read())
        )
        changes = diff_snapshots(
            existing_sessions, self._compute(user_prompts), ["session_id"]
        )
        with_tombstones = changes.withColumn(
            TOMBSTONE_COLUMN, F.col("change_type") == "delete"
        )
        self.table.upsert(with_tombstones.drop("change_type"), version)


class TextFeaturesView(LogView):
    """The log with raw text replaced by text features. Only upserted prompts are recomputed."""

    def __init__(self, log: StoredLog, path: str, rules: Rules = DEFAULT_RULES):
        super().__init__(log, KeyedTable(log.spark, path, ["prompt_id"]), rules)

    def _compute(self, prompts: DataFrame) -> DataFrame:
        # Keep the text of prompts with a null timestamp, as it is used to number their sessions.
        text_columns = {
            name: F.when(F.isnull("timestamp"), F.col(name))
            for name in ("prompt_text", "error_description")
        }
        with_features = add_text_features(add_clean_text(prompts), self.rules)
        return with_features.withColumns(text_columns).select(
            *LOG_COLUMNS, *TEXT_FEATURES
        )

    def _restate(self, after_version: int, version: int) -> None:
        self.table.upsert(
            self._compute(self.log.merged_rows(after_version, version)), version
        )


class DashboardView:
    """The published dashboard table.

    Every row includes the median rating and the version comparison, which any delivery can change.
    Each refresh therefore publishes a full new snapshot while readers keep using the previous one.
    It builds on a :class:`TextFeaturesView` to avoid rereading the text of unchanged prompts.
    """

    def __init__(self, log: StoredLog, path: str, rules: Rules = DEFAULT_RULES):
        self.log, self.rules = log, rules
        self.table = VersionedTable(log.spark, f"{path}/published")
        self._measured = TextFeaturesView(log, f"{path}/measured", rules)

    def refresh(self) -> None:
        """Publish the table for the current log version, unless it is already up to date."""
        self._measured.refresh()
        version = self._measured.table.latest().progress
        if self.table.has_reached(version):
            return
        enriched = enrich(
            self._measured.read(), rules=self.rules, has_text_features=True
        )
        self.table.replace(tidy(select_available(enriched)), version)

    def read(self) -> DataFrame:
        """Return a snapshot as of the last refresh, unaffected by later refreshes."""
        return self.table.read()
