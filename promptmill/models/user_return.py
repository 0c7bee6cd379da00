"""User retention prediction."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.clock import minutes_between, timestamp_ntz_lit
from promptmill.functions.numeric import flag
from promptmill.functions.outcomes import is_success
from promptmill.models.rating_fill import HIGHEST_RATING, LOWEST_RATING, valid_rating
from promptmill.models.training import add_probability, fit_logistic, sent_before
from promptmill.operators.cleaning import filter_sessionizable
from promptmill.operators.sessions import sum_by_timed_session
from promptmill.rules import DEFAULT_RULES, Rules

# Half-lives, in days, of a session's weight in the two exponentially decayed activity features.
_HALF_LIVES = (7, 30)


def predict_returns(
    log: DataFrame,
    cut_off: datetime,
    horizon_days: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each user seen before ``cut_off`` returns within the horizon.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cut-off. No later data leaks into the predictions; ``returned`` is included for evaluation.
    """
    prompts = filter_sessionizable(log)
    horizon = timedelta(days=horizon_days)
    train_df = _user_features_as_of(prompts, cut_off - horizon, horizon, rules)
    model = fit_logistic(
        train_df.withColumns({"label": F.col("returned"), "weight": F.lit(1.0)})
    )
    users = _user_features_as_of(prompts, cut_off, horizon, rules)
    return add_probability(users, model, "return_probability").drop("features")


def _user_features_as_of(
    prompts: DataFrame, as_of: datetime, horizon: timedelta, rules: Rules
) -> DataFrame:
    """Build per-user ``features`` from the history before ``as_of``, and the ``returned`` label."""
    measures = {
        "prompts": F.lit(1),
        "successes": flag(is_success(rules)),
        "satisfaction": F.zeroifnull(
            valid_rating() - (LOWEST_RATING + HIGHEST_RATING) / 2
        ),
    }
    history = prompts.filter(sent_before(as_of))
    sessions = sum_by_timed_session(history, measures, rules.session_gap_minutes)
    feature_cols = _history_features(as_of)
    users = sessions.groupBy("user_id").agg(
        F.sum("prompts").alias("past_prompts"),
        F.max("session_end").alias("last_seen"),
        *(expr.alias(name) for name, expr in feature_cols.items()),
    )
    returning_users = (
        prompts.filter(~sent_before(as_of) & sent_before(as_of + horizon))
        .select("user_id", F.lit(1).alias("returned"))
        .distinct()
    )
    labelled = users.join(returning_users, "user_id", "left").fillna(0, ["returned"])
    assembled = VectorAssembler(
        inputCols=[*feature_cols], outputCol="features"
    ).transform(labelled)
    return assembled.select(
        "user_id", "past_prompts", "last_seen", "returned", "features"
    )


def _history_features(as_of: datetime) -> dict[str, Column]:
    """Return the aggregate expressions that compute a user's features from their sessions."""
    age_days = minutes_between(F.col("session_end"), timestamp_ntz_lit(as_of)) / (
        24 * 60
    )
    decayed_activity = {
        f"activity_{d}": F.log1p(F.sum(F.pow(0.5, age_days / d))) for d in _HALF_LIVES
    }
    return {
        **decayed_activity,
        "absence": F.log1p(F.min(age_days)),
        "tenure": F.log1p(F.least(F.max(age_days), F.lit(365))),
        "sessions": F.log(F.count("*")),
        "volume": F.log(F.sum("prompts")),
        "success_rate": F.sum("successes") / F.sum("prompts"),
        "mean_satisfaction": F.sum("satisfaction") / F.sum("prompts"),
    }
