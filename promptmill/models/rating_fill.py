"""Regression-based rating imputation from prompt outcomes, improving on a global median fill."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.numeric import null_if_nan
from promptmill.functions.outcomes import speed_band, is_success
from promptmill.models.training import sent_before
from promptmill.rules import DEFAULT_RULES, Rules

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

_NUM_HASH_FEATURES = 2**9
_RESPONSE_TIME_CAP_SECONDS = 120.0


def valid_rating() -> Column:
    """Return the rating, or null if it is missing or out of range."""
    rating = F.col("feedback_rating")
    return F.when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)


def predict_ratings(
    log: DataFrame, cut_off: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``row_role``, ``given_rating``, ``predicted_rating`` and ``filled_rating``.

    A ridge regression is fitted in a single pass on the valid ratings from before ``cut_off``
    (role 'train'). The remaining valid ratings are held out ('test'), and all other prompts are
    'unrated'.
    """
    given_rating = valid_rating()
    row_role = (
        F.when(given_rating.isNull(), "unrated")
        .when(sent_before(cut_off), "train")
        .otherwise("test")
    )
    feature_cols = {
        "_succeeded": is_success(rules),
        "_speed": speed_band(rules),
        "_log_seconds": F.log1p(
            _clip(null_if_nan("response_time"), 0.0, _RESPONSE_TIME_CAP_SECONDS)
        ),
        "_sentiment": _clip(null_if_nan("sentiment_score"), -1.0, 1.0),
        "_unscored_success": F.when(
            null_if_nan("sentiment_score").isNull(), is_success(rules)
        ),
        "_version": F.col("prompt_version"),
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=[*feature_cols], outputCol="features"
    )
    features_df = hasher.transform(
        log.withColumns(
            {**feature_cols, "row_role": row_role, "given_rating": given_rating}
        )
    )

    train_df = features_df.filter("row_role = 'train'")
    if train_df.isEmpty():
        scored_df = features_df.withColumn(
            "prediction", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    else:
        regression = LinearRegression(
            labelCol="given_rating", solver="normal", regParam=0.001
        )
        scored_df = regression.fit(train_df).transform(features_df)
    predicted_rating = _clip(F.col("prediction"), LOWEST_RATING, HIGHEST_RATING)
    return scored_df.select(
        *log.columns,
        "row_role",
        "given_rating",
        predicted_rating.alias("predicted_rating"),
        F.coalesce("given_rating", predicted_rating).alias("filled_rating"),
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
