"""Dashboard labels for session size, user activity and A/B test results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptmill.rules import DEFAULT_RULES, Rules

CASUAL_USER = "Casual User"
REGULAR_USER = "Regular User"
POWER_USER = "Power User"


def session_type(prompt_count: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a session by size. One with only null prompt ids has size 0 and counts as short."""
    return (
        F.when(prompt_count == 1, "Single Query")
        .when(prompt_count <= rules.short_session_up_to, "Short Session")
        .when(prompt_count <= rules.medium_session_up_to, "Medium Session")
        .otherwise("Long Session")
    )


def user_type(prompt_count: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a user's activity by prompt count; null if the count is null."""
    return (
        F.when(prompt_count >= rules.power_user_from, POWER_USER)
        .when(prompt_count >= rules.regular_user_from, REGULAR_USER)
        .when(prompt_count.isNotNull(), CASUAL_USER)
    )


def winner(rating_lift: Column, success_lift: Column) -> Column:
    """Label the A/B test result. An arm wins only if strictly better in both rating and success."""
    return (
        F.when((rating_lift > 0) & (success_lift > 0), "V2 Wins")
        .when((rating_lift < 0) & (success_lift < 0), "V1 Wins")
        .otherwise("Mixed Results")
    )
