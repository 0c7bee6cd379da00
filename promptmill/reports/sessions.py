"""Reports on session counts, durations and concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag
from promptmill.operators.cleaning import fill_ratings, filter_sessionizable
from promptmill.operators.sessions import (
    aggregate_by_slot,
    is_session_boundary,
    session_duration,
    build_session_table,
    sum_by_timed_session,
)
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import OrderedGroups, RunningAggregate
from promptmill.scaling.quantiles import exact_quantiles, value_counts
from promptmill.scaling.scratch import materialize

CANDIDATE_GAP_MINUTES = (5, 15, 30, 60, 120)


def sessions_by_type(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize session count, duration and outcomes by type, weighting sessions equally."""
    sessions = materialize(
        build_session_table(fill_ratings(log), rules).drop(
            "session_id", "session_start", "session_end"
        )
    )
    keys = ["session_type"]
    duration = F.col("session_duration_minutes")
    medians = exact_quantiles(
        value_counts(sessions, keys, duration), keys, {"median_duration_minutes": 0.5}
    )
    summary = sessions.groupBy(*keys).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("prompts_in_session").alias("prompts"),
        F.avg(duration).alias("avg_duration_minutes"),
        F.avg("avg_session_rating").alias("avg_session_rating"),
        F.avg("session_success_rate").alias("avg_session_success_rate"),
    )
    return summary.join(medians, keys).select(
        *keys,
        "sessions",
        "users",
        "prompts",
        "avg_duration_minutes",
        "median_duration_minutes",
        "avg_session_rating",
        "avg_session_success_rate",
    )


def sessions_by_gap(
    log: DataFrame, gaps: Sequence[int] = CANDIDATE_GAP_MINUTES
) -> DataFrame:
    """Compute session count and length for each inactivity gap in ``gaps`` (in minutes).

    Time slots sized to the shortest gap are reused for every gap, so the log is read and shuffled
    only once.
    """
    slots = aggregate_by_slot(filter_sessionizable(log), {"rows": F.lit(1)}, min(gaps))
    previous_time = F.lag("last_time").over(
        Window.partitionBy("user_id").orderBy("_slot")
    )
    is_new = is_session_boundary(
        F.col("previous_time"), F.col("first_time"), F.col("gap_minutes")
    )
    gap_window = Window.partitionBy("user_id", "gap_minutes").orderBy("_slot")
    sessions = (
        slots.withColumn("previous_time", previous_time)
        .withColumn("gap_minutes", F.explode(F.lit(sorted(set(gaps)))))
        .withColumn("session_number", F.sum(flag(is_new)).over(gap_window))
        .groupBy("user_id", "gap_minutes", "session_number")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
        )
    )
    return sessions.groupBy("gap_minutes").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("rows") == 1).alias("single_row_sessions"),
        F.avg("rows").alias("avg_rows"),
        F.max("rows").alias("max_rows"),
        F.avg(session_duration()).alias("avg_duration_minutes"),
    )


def daily_peak_concurrency(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each day's session count, peak concurrency and the time the peak was first reached.

    A session is open from its first to its last prompt, inclusive. It emits a start event on every
    date it spans, so the sweep-line count runs independently for each date.
    """
    sessions = sum_by_timed_session(log, {}, rules.session_gap_minutes)
    first_date = F.to_date("session_start")
    last_date = F.to_date("session_end")
    epoch_day = F.explode(F.sequence(F.unix_date(first_date), F.unix_date(last_date)))
    date = F.col("date")
    start_event = (
        F.greatest("session_start", date.cast("timestamp_ntz")),
        F.lit(1),
        F.lit(0),
    )
    end_event = (F.when(date == last_date, F.col("session_end")), F.lit(0), F.lit(1))
    event_counts = materialize(
        sessions.withColumn("day", epoch_day)
        .withColumn("date", F.date_from_unix_date("day"))
        .select(
            date,
            F.stack(F.lit(2), *start_event, *end_event).alias(
                "instant", "opened", "closed"
            ),
        )
        .filter(F.isnotnull("instant"))
        .groupBy(date, "instant")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    return (
        OrderedGroups.of(event_counts, ["date"], ["instant"])
        .with_columns(
            open_after=RunningAggregate(F.sum, F.col("opened") - F.col("closed"))
        )
        .rows()
        .withColumn("open", F.col("open_after") + F.col("closed"))
        .groupBy(date)
        .agg(
            F.sum("opened").alias("sessions"),
            F.max("open").alias("peak_sessions"),
            F.min_by("instant", F.struct(F.negative("open"), "instant")).alias(
                "peak_at"
            ),
        )
    )
