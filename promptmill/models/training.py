"""Training and scoring helpers shared by the models."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.clock import timestamp_ntz_lit
from promptmill.scaling.scratch import materialize

# Fallback prediction when a classifier has no training data.
DEFAULT_PROBABILITY = 0.5


def sent_before(cut_off: datetime) -> Column:
    """Return whether a prompt's timestamp is non-null and earlier than ``cut_off``."""
    return F.isnotnull("timestamp") & (F.col("timestamp") < timestamp_ntz_lit(cut_off))


def fit_logistic(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of a 0/1 ``label`` on ``features``, weighted by ``weight``.

    Returns None if ``train_df`` is empty.
    """
    train_df = materialize(train_df.select("features", "label", "weight"))
    if train_df.isEmpty():
        return None
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.001, maxIter=50, tol=1e-5
    )
    return regression.fit(train_df)


def add_probability(
    df: DataFrame, model: LogisticRegressionModel | None, output_col: str
) -> DataFrame:
    """Add ``output_col``, the probability of label 1 predicted from each row's ``features``."""
    if model is None:
        return df.withColumn(output_col, F.lit(DEFAULT_PROBABILITY))
    probability = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def fit_k_means(df: DataFrame, num_clusters: int, seed: int) -> KMeansModel | None:
    """Fit k-means on ``features``, capping k at the number of distinct points.

    Returns None if that leaves fewer than two clusters.
    """
    # Spark's k-means fails when k exceeds the number of distinct points.
    effective_k = (
        df.select(F.xxhash64("features")).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        return None
    return KMeans(k=effective_k, seed=seed, maxIter=100, tol=0.005).fit(df)


def add_cluster(df: DataFrame, model: KMeansModel | None, output_col: str) -> DataFrame:
    """Add ``output_col``, the index of the cluster nearest to each row's ``features``."""
    if model is None:
        return df.withColumn(output_col, F.lit(0))
    return model.transform(df, {model.predictionCol: output_col})
