"""User journey reports. Prompts without a user ID or timestamp are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.clock import seconds_between
from promptmill.functions.numeric import flag, holds, share
from promptmill.functions.outcomes import is_success
from promptmill.operators.cleaning import add_clean_text, filter_sessionizable
from promptmill.operators.sessions import (
    is_session_boundary,
    session_steps,
    user_timelines,
)
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningAggregate,
    row_position,
)

START = "(start)"
END = "(end)"
UNKNOWN_TYPE = "(unknown)"


def prompt_type_label() -> Column:
    """Return the prompt type, or ``UNKNOWN_TYPE`` if it is null."""
    return F.coalesce("prompt_type", F.lit(UNKNOWN_TYPE))


def depth_funnel(
    log_df: DataFrame, max_depth: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the sessions that reach each depth and those that exit there.

    The ``max_depth`` bucket also includes all deeper steps.
    """
    step = F.col("step")
    succeeded = F.col("state")
    is_exit = F.isnull("next_state")
    return (
        session_steps(log_df, is_success(rules), rules)
        .groupBy(F.least(step, F.lit(max_depth)).cast("int").alias("depth"))
        .agg(
            F.count_if(step <= max_depth).alias("sessions"),
            F.count("*").alias("prompts"),
            share(succeeded).alias("success_rate"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_exit & ~succeeded).alias("exits_after_failure"),
        )
    )


def type_transitions(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count transitions between prompt types within sessions, including start and end states."""
    start_transition = (F.when(F.col("step") == 1, START), "state")
    next_transition = ("state", F.coalesce("next_state", F.lit(END)))
    transition_cols = F.stack(F.lit(2), *start_transition, *next_transition).alias(
        "from_type", "to_type"
    )
    from_type_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        session_steps(log_df, prompt_type_label(), rules)
        .select("user_id", "session_number", transition_cols)
        .filter(F.isnotnull("from_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id", "session_number").alias("sessions"),
        )
        .withColumn("probability", F.try_divide("transitions", from_type_total))
    )


def abandonment_by_failure_streak(
    log_df: DataFrame, longest: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exit rate by number of consecutive failures within a session.

    ``failures_in_a_row`` is 0 for a success and is capped at ``longest``.
    ``next_success_rate`` is the success rate of the next prompt in sessions that continued.
    """
    timestamp = F.col("timestamp")
    succeeded = F.col("success")
    gap_minutes = rules.session_gap_minutes
    prompts_df = filter_sessionizable(log_df).select(
        "user_id", timestamp, "prompt_id", is_success(rules).alias("success")
    )
    position = F.col("position")
    is_session_start = is_session_boundary(
        F.col("previous_time"), timestamp, gap_minutes
    )
    reset_position = F.when(succeeded, position).when(is_session_start, position - 1)
    streak_length = F.least(position - F.col("before_streak"), F.lit(longest)).cast(
        "int"
    )
    is_exit = is_session_boundary(timestamp, F.col("next_time"), gap_minutes)
    return (
        user_timelines(prompts_df, [succeeded])
        .with_columns(
            position=row_position(),
            previous_time=Lag(timestamp),
            next_time=Lead(timestamp),
            next_success=Lead(flag(succeeded)),
        )
        .with_columns(before_streak=RunningAggregate(F.max, reset_position))
        .rows()
        .groupBy(streak_length.alias("failures_in_a_row"))
        .agg(
            F.count("*").alias("prompts"),
            F.count_if(is_exit).alias("exits"),
            share(is_exit).alias("exit_rate"),
            F.avg(F.when(~is_exit, F.col("next_success"))).alias("next_success_rate"),
        )
    )


def next_action_after_failure(
    log_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count how often users retry, send a different prompt or abandon, per failure status.

    A failure's follow-up is the user's first strictly later prompt within the session gap.
    """
    timestamp = F.col("timestamp")
    failed = ~is_success(rules)
    prompts_df = add_clean_text(filter_sessionizable(log_df)).select(
        "user_id",
        timestamp,
        "prompt_id",
        "completion_status",
        F.col("prompt_text_clean").alias("text"),
    )
    # In descending order, a timestamp's first prompt is the last row before the timestamp changes.
    # The running minimum propagates it to all prompts tied at the next-earlier timestamp.
    descending_order = [
        timestamp.desc(),
        F.desc_nulls_first("prompt_id"),
        F.desc("text"),
        failed.desc(),
    ]
    current_prompt = F.struct(timestamp, "text", failed.alias("failed"))
    later_prompt = F.when(F.col("after.timestamp") > timestamp, F.col("after"))
    failures_df = (
        OrderedGroups.of(
            prompts_df,
            ["user_id"],
            descending_order,
            sized_by=filter_sessionizable(log_df),
        )
        .with_columns(after=Lag(current_prompt))
        .with_columns(follow_up=RunningAggregate(F.min, later_prompt))
        .rows()
        .filter(failed)
    )
    follow_up = F.col("follow_up")
    text = F.col("text")
    abandoned = is_session_boundary(
        timestamp, follow_up["timestamp"], rules.session_gap_minutes
    )
    retried = holds(~abandoned & (follow_up["text"] == text) & (text != ""))
    delay_seconds = seconds_between(timestamp, follow_up["timestamp"])
    return failures_df.groupBy("completion_status").agg(
        F.count("*").alias("failures"),
        F.count_if(abandoned).alias("abandoned"),
        F.count_if(retried).alias("retried"),
        F.count_if(~abandoned & ~retried).alias("moved_on"),
        F.count_if(retried & ~follow_up["failed"]).alias("recovered"),
        F.avg(F.when(retried, delay_seconds)).alias("avg_retry_seconds"),
    )
