"""Pipeline that builds the wide dashboard table from the typed log."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.operators import cleaning, features, sessions, users, versions
from promptmill.operators.summary import SUMMARY_INPUTS, summarize
from promptmill.operators.tidy import select_available, tidy
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.skew import salted_join
from promptmill.schema import (
    DASHBOARD_COLUMNS,
    LOG_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)

# Maps each stage to the stage it depends on. Cleaning always runs, even if not selected.
PREREQUISITES = {
    "cleaning": None,
    "time": None,
    "text": None,
    "business": "text",
    "sessions": "business",
    "versions": "business",
    "users": "sessions",
}
ALL_STAGES = tuple(PREREQUISITES)


def validate_stages(stages: Collection[str]) -> None:
    """Raise ``ValueError`` if a stage is unknown or its prerequisite is not selected."""
    for stage in stages:
        if stage not in PREREQUISITES:
            raise ValueError(
                f"Unknown stage '{stage}'; choose from {', '.join(ALL_STAGES)}"
            )
        prerequisite = PREREQUISITES[stage]
        if prerequisite is not None and prerequisite not in stages:
            raise ValueError(f"Stage '{stage}' needs stage '{prerequisite}'")


def enrich(
    log: DataFrame,
    stages: Collection[str] = ALL_STAGES,
    rules: Rules = DEFAULT_RULES,
    only_users: Column | None = None,
    has_text_features: bool = False,
) -> DataFrame:
    """Add the columns derived by the selected stages to the log, without output formatting.

    The log is shuffled once, for the session join. Stages are ordered to minimize the shuffled
    data: text is reduced to features before the join, and everything else is derived after it.

    ``only_users`` is a predicate on ``user_id`` that limits enrichment to matching users. The
    median and the version comparison still cover the whole log. If ``has_text_features`` is set,
    text features are read from ``log`` instead of being computed.
    """
    require_columns(log, REQUIRED_COLUMNS)
    validate_stages(stages)

    def process_text(prompts: DataFrame) -> DataFrame:
        if has_text_features:
            return prompts
        cleaned_df = cleaning.add_clean_text(prompts)
        return (
            features.add_text_features(cleaned_df, rules)
            if "text" in stages
            else cleaned_df
        )

    input_columns = (
        (*LOG_COLUMNS, *features.TEXT_FEATURES) if has_text_features else LOG_COLUMNS
    )
    filled_df = cleaning.fill_missing(select_available(log, input_columns), rules)
    df = filled_df if only_users is None else filled_df.filter(only_users)
    if "sessions" in stages:
        df = sessions.attach_sessions(df, rules, before_join=process_text)
    else:
        df = process_text(df)
    if "users" in stages:
        df = users.add_user_types(df, rules)
    if "time" in stages:
        df = features.add_time_features(df, rules)
    if "business" in stages:
        df = features.add_business_metrics(df, rules)
    if "versions" in stages:
        df = versions.attach_verdict(df, versions.compare_versions(filled_df, rules))
    return df


def build_dashboard(
    log: DataFrame, stages: Collection[str] = ALL_STAGES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the dashboard table, with one formatted row per row of ``log``.

    It has 53 columns, minus those from skipped stages and optional ones missing from ``log``.
    """
    return tidy(select_available(enrich(log, stages, rules)))


def dashboard_kpis(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the full dashboard table's KPIs, skipping sessionization, which they do not need."""
    enriched_df = enrich(log, set(ALL_STAGES) - {"sessions", "users"}, rules)
    with_counts_df = salted_join(
        enriched_df, users.prompt_counts(log), ["user_id"], sized_by=log
    )
    missing_columns = set(OPTIONAL_COLUMNS) - set(log.columns)
    kpis = summarize(
        tidy(
            select_available(
                users.add_user_types(with_counts_df, rules), SUMMARY_INPUTS
            )
        )
    )
    return kpis.withColumn(
        "column_count", F.lit(len(DASHBOARD_COLUMNS) - len(missing_columns))
    )
