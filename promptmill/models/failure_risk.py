"""Predict a prompt's failure probability using only features available when it is sent."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.clock import day_part
from promptmill.functions.numeric import flag
from promptmill.functions.outcomes import is_success
from promptmill.functions.text import clean_text
from promptmill.models.training import add_probability, fit_logistic
from promptmill.operators.features import add_word_count
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.sources.folder import Folder

_CATEGORICAL_COLUMNS = ("prompt_type", "prompt_version", "device_type", "user_segment")
_FEATURE_COLUMNS = (
    *(f"_{name}" for name in _CATEGORICAL_COLUMNS),
    "_length",
    "_day_part",
    "is_premium_user",
)
_NUM_HASHED_FEATURES = 2**12


@dataclass(frozen=True)
class FailureRiskModel:
    """A logistic regression on a prompt's type, version, device, plan, length and time of day.

    All features are categorical, so the log is aggregated once and the solver iterates over
    weighted feature combinations instead of prompts. Feature hashing lets unseen values be scored.
    """

    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, log: DataFrame, rules: Rules = DEFAULT_RULES) -> "FailureRiskModel":
        """Train the model on all prompts in ``log``."""
        counts = (
            _add_features(log)
            .groupBy(*_FEATURE_COLUMNS, flag(~is_success(rules)).alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        return cls(fit_logistic(_hash_features(counts)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FailureRiskModel":
        """Load a model that :meth:`save` wrote to ``model_dir``."""
        if not Folder(spark, model_dir).exists():
            raise FileNotFoundError(f"No model at {model_dir}")
        path = f"{model_dir}/regression"
        return cls(
            LogisticRegressionModel.load(path) if Folder(spark, path).exists() else None
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one."""
        Folder(spark, model_dir).create()
        if self.regression is not None:
            self.regression.save(f"{model_dir}/regression")

    def score(self, prompts: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to a batch or streaming DataFrame of prompts."""
        encoded = _hash_features(_add_features(prompts))
        scored = add_probability(encoded, self.regression, "failure_probability")
        return scored.select(*prompts.columns, "failure_probability")


def _add_features(prompts: DataFrame) -> DataFrame:
    length_bucket = F.floor(F.log2(F.col("word_count") + 1))
    return add_word_count(prompts).withColumns(
        {
            **{f"_{name}": clean_text(name) for name in _CATEGORICAL_COLUMNS},
            "_length": F.least(length_bucket, F.lit(8)).cast("string"),
            "_day_part": day_part(F.hour("timestamp")),
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(df)
