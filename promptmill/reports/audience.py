"""Reports on user segments, activity, retention and plan changes.

Prompts are first aggregated to one row per user and day, week or month. The size of a window over
one user's rows, or over all dates, then depends on the date range rather than on prompt volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.clock import month_start, week_start
from promptmill.functions.labels import user_type
from promptmill.functions.numeric import flag, to_hundredths, round_scaled
from promptmill.functions.outcomes import is_success
from promptmill.functions.text import clean_label
from promptmill.operators.cleaning import filter_known_users, filter_sessionizable
from promptmill.operators.features import add_engagement
from promptmill.operators.sessions import user_timelines
from promptmill.operators.users import earliest_non_null, user_session_totals
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.ordered import Lead, Lag, RunningAggregate

CUBE_DIMENSIONS = ("user_segment", "user_type", "device_type", "location")
INACTIVE = "Inactive"

# Length of the trailing window, in days, for each active-user metric.
ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def segment_cube(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute KPIs for every combination of the dashboard's four filters, where null means "all".

    Labels are normalized as on the dashboard. A ``cube`` with a distinct count would shuffle every
    user sixteen times, so per-user totals are repartitioned once and exploded within partitions.
    """
    metric_aggs = {
        "prompts": F.count("*"),
        "successes": F.count_if(is_success(rules)),
        "rating": F.sum(round_scaled(F.col("feedback_rating"), 3)),
        "engagement": F.sum("engagement_score"),
    }
    user_totals_df = (
        add_engagement(log_df, rules)
        .groupBy("user_id", "user_segment", "device_type", "location")
        .agg(
            F.count("prompt_id").alias("with_id"),
            *(v.alias(name) for name, v in metric_aggs.items()),
        )
        .withColumn("shown_id", clean_label("user_id"))
        .repartition("shown_id")
    )
    user_prompt_count = F.sum("with_id").over(Window.partitionBy("shown_id", "user_id"))
    user_type_col = F.when(F.isnotnull("user_id"), user_type(user_prompt_count, rules))
    grouping_set_ids = F.explode(
        F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))
    )
    masked_dimensions = {
        name: F.expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL)")
        for bit, name in enumerate(CUBE_DIMENSIONS)
    }
    prompt_count = F.sum("prompts")
    return (
        user_totals_df.withColumn("user_type", user_type_col)
        .withColumns({name: clean_label(name) for name in CUBE_DIMENSIONS})
        .withColumn("subset", grouping_set_ids)
        .withColumns(masked_dimensions)
        .groupBy("shown_id", *CUBE_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in metric_aggs))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            prompt_count.alias("prompts"),
            F.count("*").alias("users"),
            (F.sum("successes") / prompt_count).alias("success_rate"),
            (F.sum("rating") / prompt_count).alias("avg_rating"),
            (F.sum("engagement") / prompt_count).alias("avg_engagement"),
        )
    )


def user_type_mix(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down users, prompts and sessions by user type and earliest non-null premium flag."""
    users_df = (
        filter_known_users(log_df)
        .groupBy("user_id")
        .agg(
            user_type(F.count("prompt_id"), rules).alias("user_type"),
            earliest_non_null("is_premium_user").alias("is_premium_user"),
            F.count("*").alias("prompts"),
            F.count_if(is_success(rules)).alias("successes"),
        )
        .join(user_session_totals(log_df, rules), "user_id")
    )
    group_totals_df = users_df.groupBy("user_type", "is_premium_user").agg(
        F.count("*").alias("users"),
        *(F.sum(name).alias(name) for name in ("prompts", "sessions", "successes")),
    )
    global_window = (
        Window.partitionBy()
    )  # Safe unpartitioned: there are only six groups.
    return group_totals_df.select(
        "user_type",
        "is_premium_user",
        "users",
        F.try_divide("users", F.sum("users").over(global_window)).alias("user_share"),
        "prompts",
        F.try_divide("prompts", F.sum("prompts").over(global_window)).alias(
            "prompt_share"
        ),
        "sessions",
        F.try_divide("successes", "prompts").alias("success_rate"),
    )


def active_users(log_df: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU, new users and stickiness for each date with activity.

    Each active day opens an interval that ends when the trailing window expires or on the user's
    next active day, whichever comes first. A user's intervals never overlap, so a running sum of
    +1 at each start and -1 at each end equals the distinct user count.
    """
    user_days_df = (
        filter_sessionizable(log_df)
        .select("user_id", F.to_date("timestamp").alias("date"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    max_end_date = F.date_add("date", max(ACTIVITY_WINDOW_DAYS.values()))
    intervals_df = (
        user_days_df.select(
            "date",
            F.least(F.lead("date").over(user_window), max_end_date).alias("next_date"),
            F.lag("date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("date", "next_date", "is_first")
        .agg(F.count("*").alias("users"))
    )
    user_count = F.col("users")
    deltas = [
        ("new_users", F.col("date"), F.when(F.col("is_first"), user_count).otherwise(0))
    ]
    for name, window_days in ACTIVITY_WINDOW_DAYS.items():
        deltas.append((name, F.col("date"), user_count))
        deltas.append(
            (name, F.least("next_date", F.date_add("date", window_days)), -user_count)
        )
    delta_structs = [
        F.struct(F.lit(name).alias("figure"), date.alias("date"), delta.alias("change"))
        for name, date, delta in deltas
    ]
    cumulative_window = Window.orderBy("date")
    return (
        intervals_df.select(F.inline(F.array(*delta_structs)))
        .groupBy("date")
        .pivot("figure", [*ACTIVITY_WINDOW_DAYS, "new_users"])
        .sum("change")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ACTIVITY_WINDOW_DAYS}
        )
        .filter("daily_users > 0")
        .withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))
    )


def weekly_retention(log_df: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new users that is active in each later week."""
    user_weeks_df = (
        filter_sessionizable(log_df)
        .select("user_id", week_start("timestamp").alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.try_divide("active_users", "cohort_users"))
    )


def most_engaged_users(
    log_df: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` users per segment, ranked by total engagement within that segment.

    Spark applies the rank limit in each task before the shuffle, so no single task receives an
    entire segment.
    """
    total_engagement = (
        F.zeroifnull(F.sum(to_hundredths(F.col("engagement_score")))) / 100
    )
    rank_window = Window.partitionBy("user_segment").orderBy(
        F.desc("total_engagement"), "user_id"
    )
    return (
        filter_known_users(add_engagement(log_df, rules))
        .filter(F.isnotnull("user_segment"))
        .groupBy("user_segment", "user_id")
        .agg(F.count("*").alias("prompts"), total_engagement.alias("total_engagement"))
        .withColumn("user_rank", F.row_number().over(rank_window))
        .filter(F.col("user_rank") <= top_n)
        .select("user_segment", "user_rank", "user_id", "prompts", "total_engagement")
    )


def monthly_migration(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count month-over-month transitions between user types, including to and from inactivity."""
    user_months_df = (
        filter_sessionizable(log_df)
        .filter(F.isnotnull("prompt_id"))
        .groupBy("user_id", month_start("timestamp").alias("month"))
        .agg(user_type(F.count("*"), rules).alias("kind"))
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    next_month = F.add_months("month", 1)
    was_active = F.lag("month").over(user_window) == F.add_months("month", -1)
    month_states_df = user_months_df.withColumns(
        {
            "kind_before": F.when(
                was_active, F.lag("kind").over(user_window)
            ).otherwise(INACTIVE),
            "pauses": ~F.equal_null(F.lead("month").over(user_window), next_month),
        }
    )
    active_transition = ("month", "kind_before", "kind")
    churn_transition = (F.when(F.col("pauses"), next_month), "kind", F.lit(INACTIVE))
    group_keys = ["month_start", "from_type", "to_type"]
    transitions_df = (
        month_states_df.select(
            F.stack(F.lit(2), *active_transition, *churn_transition).alias(*group_keys)
        )
        .filter(F.isnotnull("month_start"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("users"))
    )
    has_prompts = F.bool_or(F.col("to_type") != INACTIVE).over(
        Window.partitionBy("month_start")
    )
    from_type_users = F.sum("users").over(
        Window.partitionBy("month_start", "from_type")
    )
    return (
        transitions_df.withColumn("has_prompts", has_prompts)
        .filter("has_prompts")
        .select(
            *group_keys,
            "users",
            F.try_divide("users", from_type_users).alias("share_of_from_type"),
        )
    )


def plan_periods(log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's segment and premium flag.

    ``valid_to`` is null for the user's current period.
    """
    plan = F.struct("user_segment", "is_premium_user")
    prompts_df = (
        filter_sessionizable(log_df)
        .filter(F.isnotnull("user_segment"))
        .select("user_id", "timestamp", "prompt_id", plan.alias("plan"))
    )
    plan_changed = flag(~F.equal_null("plan", "previous_plan"))
    has_ended = F.count("next_time") == F.count("*")
    return (
        user_timelines(prompts_df, ["plan"])
        .with_columns(previous_plan=Lag("plan"), next_time=Lead("timestamp"))
        .with_columns(period_number=RunningAggregate(F.sum, plan_changed))
        .rows()
        .groupBy(
            "user_id", "period_number", "plan.user_segment", "plan.is_premium_user"
        )
        .agg(
            F.min("timestamp").alias("valid_from"),
            F.when(has_ended, F.max("next_time")).alias("valid_to"),
            F.count("*").alias("prompts"),
        )
    )
