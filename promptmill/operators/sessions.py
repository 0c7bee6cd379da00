"""Sessionization: split each user's time-ordered prompts on inactivity longer than the session gap.

An interval exactly equal to the gap does not start a new session. A prompt with a null timestamp
forms its own session, numbered after the user's other sessions. A prompt with a null user belongs
to no session.

Prompts are pre-aggregated by user and time slot, where the slot width equals the gap. A session
boundary cannot fall inside a slot, so sessions are detected by comparing slots. This limits even
the busiest user to 48 rows a day, regardless of prompt volume or session length.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.clock import (
    ntz_to_utc,
    utc_to_ntz,
    minutes,
    minutes_between,
    time_bucket,
)
from promptmill.functions.labels import session_type
from promptmill.functions.numeric import flag
from promptmill.functions.outcomes import is_success
from promptmill.operators.cleaning import (
    filter_known_users,
    filter_timestamped,
    filter_sessionizable,
)
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningAggregate,
    row_position,
)
from promptmill.scaling.skew import HotGroups
from promptmill.schema import LOG_COLUMNS, require_columns

# Sentinel slot for null timestamps; sorts after all real slots.
_NULL_TIME_SLOT = 2**62
# These columns are hashed for tie-breaking to avoid shuffling the full text.
_FREE_TEXT_COLUMNS = ("prompt_text", "error_description")


def is_session_boundary(
    earlier: Column, later: Column, gap_minutes: Column | int
) -> Column:
    """Return whether consecutive timestamps are in different sessions; true if either is null."""
    return F.coalesce(later - earlier > minutes(gap_minutes), F.lit(True))


def session_id(session_number: Column | str = "session_number") -> Column:
    """Build a session ID, such as ``u17_session_3``."""
    return F.concat(F.col("user_id").cast("string"), F.lit("_session_"), session_number)


def session_duration() -> Column:
    """Return the minutes from ``session_start`` to ``session_end``, or 0 if they are null."""
    return F.coalesce(
        minutes_between(F.col("session_start"), F.col("session_end")), F.lit(0.0)
    )


def _slot(gap_minutes: int) -> Column:
    return F.coalesce(
        time_bucket(F.col("timestamp"), gap_minutes), F.lit(_NULL_TIME_SLOT)
    )


def aggregate_by_slot(
    log: DataFrame, measures: Mapping[str, Column], gap_minutes: int
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and each measure's sum per user and ``_slot``."""
    return log.groupBy("user_id", _slot(gap_minutes).alias("_slot")).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )


def _number_sessions(spans: OrderedGroups, gap_minutes: int) -> DataFrame:
    is_new_session = is_session_boundary(
        F.col("previous_time"), F.col("first_time"), gap_minutes
    )
    return (
        spans.with_columns(previous_time=Lag("last_time"))
        .with_columns(session_number=RunningAggregate(F.sum, flag(is_new_session)))
        .rows()
    )


def _untimed_sort_key(rules: Rules, *tie_breakers: Column) -> Column:
    """Build the sort key for null-timestamp prompts: ID, session metrics, then tie-breakers."""
    id_sort_key = (F.isnull("prompt_id"), "prompt_id")
    return F.struct(
        *id_sort_key, is_success(rules), "feedback_rating", F.struct(*tie_breakers)
    )


def sum_by_timed_session(
    log: DataFrame, measures: Mapping[str, Column], gap_minutes: int
) -> DataFrame:
    """Aggregate rows with a non-null ``user_id`` and ``timestamp`` into one row per session.

    The columns are ``user_id``, ``session_number``, ``session_start``, ``session_end`` and the sum
    of each per-row measure.
    """
    slots = aggregate_by_slot(filter_sessionizable(log), measures, gap_minutes)
    return _merge_spans_into_sessions(
        OrderedGroups.bounded(slots, ["user_id"], ["_slot"]), measures, gap_minutes
    )


def sum_by_session(
    log: DataFrame,
    measures: Mapping[str, Column],
    gap_minutes: int,
    untimed_order: Column,
) -> DataFrame:
    """Extend :func:`sum_by_timed_session` with null-timestamp sessions, in ``untimed_order``."""
    untimed_df = (
        filter_known_users(log)
        .filter(F.isnull("timestamp"))
        .select(
            "user_id",
            F.lit(_NULL_TIME_SLOT).alias("_slot"),
            untimed_order.alias("_order"),
            *(value.alias(name) for name, value in measures.items()),
        )
    )
    slots = aggregate_by_slot(filter_sessionizable(log), measures, gap_minutes)
    spans = slots.unionByName(untimed_df, allowMissingColumns=True)
    # The date range bounds the slots per user, so only null-timestamp rows can cause skew.
    user_groups = OrderedGroups.of(
        spans, ["user_id"], ["_slot", "_order"], sized_by=untimed_df
    )
    return _merge_spans_into_sessions(user_groups, measures, gap_minutes)


def _merge_spans_into_sessions(
    spans: OrderedGroups, measures: Iterable[str], gap_minutes: int
) -> DataFrame:
    return (
        _number_sessions(spans, gap_minutes)
        .groupBy("user_id", "session_number")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def build_session_table(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per session with its size, time span, mean rating, success rate and type.

    Missing ratings must already be imputed. The size counts prompts with a non-null ID, while the
    means cover all rows.
    """
    measures = {
        "rows": F.lit(1),
        "prompts_in_session": flag(F.isnotnull("prompt_id")),
        "rating_total": F.col("feedback_rating"),
        "successes": flag(is_success(rules)),
    }
    sessions = sum_by_session(
        log, measures, rules.session_gap_minutes, _untimed_sort_key(rules)
    )
    return sessions.select(
        session_id().alias("session_id"),
        "user_id",
        "prompts_in_session",
        "session_start",
        "session_end",
        session_duration().alias("session_duration_minutes"),
        F.try_divide("rating_total", "rows").alias("avg_session_rating"),
        F.try_divide("successes", "rows").alias("session_success_rate"),
        session_type(F.col("prompts_in_session"), rules).alias("session_type"),
    )


def sessionize_events(
    events: DataFrame, user_column: str, time_column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate any event log into sessions, given the names of its user and time columns.

    For timezone-aware timestamps, gaps are measured in elapsed time, unaffected by clock changes
    such as DST, and each session's start and end are also timezone-aware.
    """
    require_columns(events, [user_column, time_column])
    is_tz_aware = dict(events.dtypes)[time_column] == "timestamp"
    time = (
        utc_to_ntz(time_column)
        if is_tz_aware
        else F.col(time_column).cast("timestamp_ntz")
    )
    timeline = events.select(
        F.col(user_column).alias("user_id"), time.alias("timestamp")
    )
    bounds = [
        ntz_to_utc(F.col(name)).alias(name) if is_tz_aware else name
        for name in ("session_start", "session_end")
    ]
    # Null-timestamp sessions are identical here, so their order does not affect the result.
    untimed_order = F.lit(0)
    measures = {"event_count": F.lit(1)}
    return sum_by_session(
        timeline, measures, rules.session_gap_minutes, untimed_order
    ).select(
        F.col("user_id").alias(user_column),
        "session_number",
        "event_count",
        *bounds,
        session_duration().alias("session_duration_minutes"),
        session_type(F.col("event_count"), rules).alias("session_type"),
    )


def _map_slots_to_sessions(log: DataFrame, gap_minutes: int) -> DataFrame:
    """Map each user and slot to its session's number and metrics, and the user's prompt count."""
    measures = {
        "rows": F.lit(1),
        "prompts": flag(F.isnotnull("prompt_id")),
        "rating_total": F.col("feedback_rating"),
    }
    slots = aggregate_by_slot(filter_known_users(log), measures, gap_minutes)
    numbered_df = _number_sessions(
        OrderedGroups.bounded(slots, ["user_id"], ["_slot"]), gap_minutes
    )
    user_window = Window.partitionBy("user_id")
    session_window = Window.partitionBy("user_id", "session_number")
    session_totals = {name: F.sum(name).over(session_window) for name in measures}
    start = F.min("first_time").over(session_window)
    end = F.max("last_time").over(session_window)
    return numbered_df.select(
        "user_id",
        "_slot",
        F.col("session_number").alias("_number"),
        session_totals["prompts"].alias("_prompts"),
        minutes_between(start, end).alias("_duration"),
        (session_totals["rating_total"] / session_totals["rows"]).alias("_rating"),
        F.sum("prompts").over(user_window).alias("_user_prompts"),
    )


def attach_sessions(
    log: DataFrame,
    rules: Rules = DEFAULT_RULES,
    before_join: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the session ID, size, duration, type and mean rating to every prompt.

    Missing ratings must already be imputed. An anonymous prompt gets a null session ID and the
    metrics of a single-prompt session. The same join adds ``user_prompt_count``, so deriving user
    types needs no second shuffle of the log.

    ``before_join`` can add per-prompt columns ahead of the shuffle. Compute text features there:
    the raw text is then not shuffled, and the session detection scans do not compute them.
    """
    slotted_df = log.withColumn("_slot", _slot(rules.session_gap_minutes))
    hot_groups = HotGroups.of(slotted_df, ["user_id", "_slot"])
    is_anonymous = F.isnull("user_id")
    is_untimed = F.isnotnull("user_id") & F.isnull("timestamp")
    tie_breakers = [
        F.md5(c) if c in _FREE_TEXT_COLUMNS else F.col(c)
        for c in LOG_COLUMNS
        if c in log.columns
    ]
    sort_key = F.when(is_untimed, _untimed_sort_key(rules, *tie_breakers))
    prompts = before_join(slotted_df).withColumn("_order", sort_key)
    if (
        hot_groups.total_pieces
        and not slotted_df.filter(is_untimed & (hot_groups.pieces() > 1)).isEmpty()
    ):
        # At least one user has too many null-timestamp prompts for one task; rank them separately.
        untimed_groups = OrderedGroups.of(
            prompts.filter(is_untimed), ["user_id"], ["_order"]
        )
        ranked_df = untimed_groups.with_columns(_rank=row_position()).rows()
        prompts = hot_groups.salted(
            prompts.filter(~is_untimed).unionByName(ranked_df, allowMissingColumns=True)
        )
    else:
        # A user's null-timestamp prompts share a slot, so ranking can reuse the join's shuffle.
        slot_window = Window.partitionBy(*hot_groups.salted_keys).orderBy("_order")
        prompts = hot_groups.salted(prompts).withColumn(
            "_rank", F.when(is_untimed, F.row_number().over(slot_window))
        )

    session_size = (
        F.when(is_anonymous, 1)
        .when(is_untimed, flag(F.isnotnull("prompt_id")))
        .otherwise(F.col("_prompts"))
    )
    rating = F.when(is_anonymous | is_untimed, F.col("feedback_rating")).otherwise(
        F.col("_rating")
    )
    session_columns = {
        "session_id": session_id(F.col("_number") + F.coalesce("_rank", F.lit(1)) - 1),
        "prompts_in_session": session_size,
        "session_duration_minutes": F.coalesce("_duration", F.lit(0.0)),
        "session_type": session_type(session_size, rules),
        "avg_session_rating": rating,
        "user_prompt_count": F.col("_user_prompts"),
    }
    passthrough_columns = prompts.drop(
        *session_columns, "_slot", "_salt", "_order", "_rank"
    ).columns
    joined_df = hot_groups.join_salted(
        prompts, _map_slots_to_sessions(log, rules.session_gap_minutes)
    )
    return joined_df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in session_columns.items()),
    )


def user_timelines(
    log: DataFrame, tie_breakers: Sequence[Column | str] = ()
) -> OrderedGroups:
    """Order each known user's rows by time and prompt ID (nulls last), then ``tie_breakers``."""
    sort_keys = [
        F.asc_nulls_last("timestamp"),
        F.asc_nulls_last("prompt_id"),
        *tie_breakers,
    ]
    return OrderedGroups.of(filter_known_users(log), ["user_id"], sort_keys)


def sessionize(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each prompt's per-user position, time since the previous prompt and session.

    An anonymous prompt is flagged as a new session and has nulls in the other added columns.
    """
    previous_time = F.col("_previous_time")
    time = F.col("timestamp")
    is_new_session = is_session_boundary(previous_time, time, rules.session_gap_minutes)
    sessionized_df = (
        user_timelines(log)
        .with_columns(user_position=row_position(), _previous_time=Lag(time))
        .with_columns(session_number=RunningAggregate(F.sum, flag(is_new_session)))
        .rows()
    )
    anonymous_df = log.filter(F.isnull("user_id")).drop(
        "user_position", "session_number"
    )
    return (
        sessionized_df.unionByName(anonymous_df, allowMissingColumns=True)
        .withColumns(
            {
                "time_diff_minutes": minutes_between(previous_time, time),
                "is_new_session": is_new_session,
                "session_id": session_id(),
            }
        )
        .drop("_previous_time")
    )


def session_steps(
    prompts: DataFrame, state: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute within-session state transitions for prompts with a non-null user and timestamp.

    Returns one row per prompt with ``user_id``, ``session_number``, its 1-based ``step`` in the
    session, its ``state`` and the ``next_state``, which is null at the end of a session. ``state``
    must not be null; it also breaks ties between prompts with the same timestamp and ID.
    """
    time = F.col("timestamp")
    gap_minutes = rules.session_gap_minutes
    is_new_session = is_session_boundary(F.col("previous_time"), time, gap_minutes)
    has_next_step = ~is_session_boundary(time, F.col("next_time"), gap_minutes)
    states = filter_timestamped(prompts).select(
        "user_id", "timestamp", "prompt_id", state.alias("state")
    )
    return (
        user_timelines(states, ["state"])
        .with_columns(
            position=row_position(),
            previous_time=Lag(time),
            next_time=Lead(time),
            next_state=Lead("state"),
        )
        .with_columns(
            session_number=RunningAggregate(F.sum, flag(is_new_session)),
            opened_at=RunningAggregate(
                F.max, F.when(is_new_session, F.col("position"))
            ),
        )
        .rows()
        .select(
            "user_id",
            "session_number",
            (F.col("position") - F.col("opened_at") + 1).alias("step"),
            "state",
            F.when(has_next_step, F.col("next_state")).alias("next_state"),
        )
    )
