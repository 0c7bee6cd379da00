"""Business rules shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Labels, thresholds, weights and keyword lists. Defaults match the dashboard's definitions.

    To override them, pass an instance such as ``Rules(session_gap_minutes=15)`` to any operator
    or job.
    """

    # Values read from or written to the log. The control arm is reported in the ``v1`` columns
    # and the treatment arm in the ``v2`` columns, regardless of their labels.
    success_status: str = "Success"
    no_error_description: str = "No Error"
    control_version: str = "v1"
    treatment_version: str = "v2"

    # Keywords matched as substrings to classify prompt intent.
    code_keywords: tuple[str, ...] = (
        "function",
        "class",
        "import",
        "return",
        "python",
        "javascript",
        "sql",
        "code",
    )
    help_keywords: tuple[str, ...] = (
        "help",
        "explain",
        "how to",
        "what is",
        "guide",
        "tutorial",
    )
    creative_keywords: tuple[str, ...] = (
        "write",
        "create",
        "generate",
        "make",
        "design",
        "story",
    )

    # Thresholds for the per-prompt indicators.
    first_business_hour: int = 9
    last_business_hour: int = 17
    high_rating_from: float = 4
    low_rating_up_to: float = 2
    fast_seconds_up_to: float = 3
    slow_seconds_above: float = 10
    neutral_sentiment_within: float = 0.1

    # Engagement score weights and point scales for the rating, success and length components.
    rating_weight: float = 0.4
    success_weight: float = 0.3
    length_weight: float = 0.3
    success_points: float = 2
    words_per_length_point: float = 20
    max_length_points: float = 2

    # Thresholds for sessionization, session types and user types.
    session_gap_minutes: int = 30
    short_session_up_to: int = 3
    medium_session_up_to: int = 6
    regular_user_from: int = 3
    power_user_from: int = 10

    def __post_init__(self) -> None:
        if self.session_gap_minutes <= 0:
            raise ValueError("session_gap_minutes must be positive")
        if self.control_version == self.treatment_version:
            raise ValueError("The control and treatment versions must differ")

    @property
    def intents(self) -> dict[str, tuple[str, ...]]:
        """Mapping from each intent's flag column to its keywords."""
        return {
            "has_code_keywords": self.code_keywords,
            "is_help_request": self.help_keywords,
            "is_creative_request": self.creative_keywords,
        }

    @property
    def arms(self) -> dict[str, str]:
        """Mapping from each experiment arm's column prefix to its ``prompt_version`` label."""
        return {"v1": self.control_version, "v2": self.treatment_version}


DEFAULT_RULES = Rules()
