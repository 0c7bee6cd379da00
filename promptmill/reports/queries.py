"""Report entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from promptmill.reports import (
    audience,
    conversion,
    correlations,
    drift,
    estimates,
    experiments,
    feedback,
    journeys,
    prompts,
    quality,
    sessions,
    significance,
    usage,
)
from promptmill.scaling.scratch import create_scratch_dir
from promptmill.sources.store import VersionedTable
from promptmill.sources.tables import read_feed, read_log


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily volume, user, success, rating, response time and engagement KPIs."""
    return usage.daily_trend(read_log(spark, tables_dir))


def usage_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate usage by weekday and hour, including hours with no activity."""
    return usage.weekly_heatmap(read_log(spark, tables_dir))


def failure_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily failure rates and flag spikes above the trailing two-week baseline."""
    return usage.failure_spikes(read_log(spark, tables_dir))


def success_change_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose monthly success rate changes into mix and rate effects by prompt type."""
    return usage.monthly_success_shifts(read_log(spark, tables_dir))


def segment_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute KPIs by segment, user type, device and location, with all subtotals."""
    return audience.segment_cube(read_log(spark, tables_dir))


def user_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize users, prompts and sessions by user type and premium status."""
    return audience.user_type_mix(read_log(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU, new users and stickiness for each day."""
    return audience.active_users(read_log(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly retention, with users cohorted by the week of their first prompt."""
    return audience.weekly_retention(read_log(spark, tables_dir))


def top_users_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten users by total engagement in each segment."""
    return audience.most_engaged_users(read_log(spark, tables_dir))


def user_type_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize monthly transitions between inactive, casual, regular and power user types."""
    return audience.monthly_migration(read_log(spark, tables_dir))


def user_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the periods during which each user's segment and premium flag were unchanged."""
    return audience.plan_periods(read_log(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each version's rating distribution and how much of it is imputed."""
    return feedback.ratings_by_version(read_log(spark, tables_dir))


def rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate ratings by response speed, sentiment and success."""
    return feedback.ratings_by_experience(read_log(spark, tables_dir))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize failures by status and error description, with affected users and timing."""
    return feedback.failures_by_error(read_log(spark, tables_dir))


def response_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact median and tail response times per version and device."""
    return feedback.response_percentiles(read_log(spark, tables_dir))


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute linear and rank correlations among rating, success, speed, sentiment and length."""
    return correlations.pairwise_correlations(read_log(spark, tables_dir))


def request_intent_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate outcomes by prompt type and the code, help, creative and question flags."""
    return prompts.outcomes_by_intent(read_log(spark, tables_dir))


def prompt_length_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate success, rating and response time by prompt length decile."""
    return prompts.outcomes_by_length(read_log(spark, tables_dir))


def top_repeated_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 most frequent prompts and their outcomes for each version."""
    return prompts.most_frequent_prompts(read_log(spark, tables_dir))


def prompt_word_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the failure rate and rating associated with each common word."""
    return prompts.outcomes_by_word(read_log(spark, tables_dir))


def keyword_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the prompts matching each intent keyword, and those matching only as a substring."""
    return prompts.keyword_matches(read_log(spark, tables_dir))


def session_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize session count, duration and outcomes by session type."""
    return sessions.sessions_by_type(read_log(spark, tables_dir))


def session_gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare session count and length for inactivity gaps from 5 to 120 minutes."""
    return sessions.sessions_by_gap(read_log(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it occurred."""
    return sessions.daily_peak_concurrency(read_log(spark, tables_dir))


def session_depth_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a funnel of session depth, showing where users drop off."""
    return journeys.depth_funnel(read_log(spark, tables_dir))


def retry_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize whether users retry, move on or leave after each failure type."""
    return journeys.next_action_after_failure(read_log(spark, tables_dir))


def failure_streak_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the abandonment rate by number of consecutive failures."""
    return journeys.abandonment_by_failure_streak(read_log(spark, tables_dir))


def prompt_type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize transitions between consecutive prompt types within sessions."""
    return journeys.type_transitions(read_log(spark, tables_dir))


def ab_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare versions within each segment, device, prompt type and location."""
    return experiments.verdict_by_slice(read_log(spark, tables_dir))


def ab_cumulative_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare versions cumulatively as of the end of each day."""
    return experiments.verdict_by_day(read_log(spark, tables_dir))


def ab_imputation_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare versions under four strategies for handling missing ratings."""
    return experiments.verdict_by_imputation_strategy(read_log(spark, tables_dir))


def ab_assignment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether users were split evenly between versions and each saw only one."""
    return experiments.assignment_health(read_log(spark, tables_dir))


def ab_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute differences between versions, with 95% confidence intervals clustered by user."""
    return significance.clustered_differences(read_log(spark, tables_dir))


def ab_within_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute paired differences for users who saw both versions, weighting users equally."""
    return significance.within_user_differences(read_log(spark, tables_dir))


def ab_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for rating and success lifts by resampling users."""
    return significance.bootstrap_lifts(read_log(spark, tables_dir))


def log_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing, blank, padded and distinct values in every log column."""
    return quality.column_profile(read_log(spark, tables_dir))


def repeated_prompt_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate prompt IDs and where their rows conflict."""
    return quality.repeated_ids(read_log(spark, tables_dir))


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile feed arrival delays and the share of records each lateness threshold covers."""
    return quality.delivery_delays(read_feed(spark, tables_dir))


def feed_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift in the feed's labels and flags relative to the stored log."""
    return drift.feature_drift(
        read_log(spark, tables_dir), read_feed(spark, tables_dir)
    )


def premium_conversion_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute time to upgrade for initially non-premium users, by the first version they saw."""
    return conversion.conversion_curve(read_log(spark, tables_dir))


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist daily user sketches and estimate active users per period from the sketches alone."""
    sketch_table = VersionedTable(spark, create_scratch_dir(spark, "user-sketches"))
    sketch_table.replace(estimates.daily_user_sketches(read_log(spark, tables_dir)))
    return estimates.users_by_period(sketch_table.read())


def approx_response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail response times per week and version."""
    return estimates.weekly_response_estimates(read_log(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the accounts and prompt texts that dominate the log and skew per-prompt KPIs."""
    return estimates.heavy_hitters(read_log(spark, tables_dir))
