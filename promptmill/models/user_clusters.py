"""Behavioural user segmentation, complementing the user types based only on prompt counts."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.outcomes import success_rate
from promptmill.models.training import add_cluster, fit_k_means
from promptmill.operators.cleaning import fill_ratings, filter_known_users
from promptmill.operators.features import add_word_count
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize

BEHAVIOUR_COLUMNS = ("log_prompts", "success_rate", "avg_rating", "avg_capped_words")


def user_behaviour(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate activity, success rate, mean rating and mean prompt length per user.

    Prompt length has the same cap as in the engagement score.
    """
    word_cap = rules.words_per_length_point * rules.max_length_points
    return (
        filter_known_users(add_word_count(fill_ratings(log)))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_prompts"),
            success_rate(rules).alias("success_rate"),
            F.avg("feedback_rating").alias("avg_rating"),
            F.avg(F.least("word_count", F.lit(word_cap))).alias("avg_capped_words"),
        )
    )


def cluster_users(
    log: DataFrame, num_clusters: int = 5, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return :func:`user_behaviour` with a ``cluster_id`` from k-means on standardised features."""
    users = materialize(user_behaviour(log, rules))
    features_df = users.withColumn("features", _standardised_features(users))
    return add_cluster(
        features_df, fit_k_means(features_df, num_clusters, seed), "cluster_id"
    ).drop("features")


def _standardised_features(users: DataFrame) -> Column:
    """Scale the features to zero mean and unit variance. Constant or all-null features become 0."""
    feature_stats = users.agg(
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in BEHAVIOUR_COLUMNS
        )
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            BEHAVIOUR_COLUMNS, feature_stats, strict=True
        )
    ]
    return array_to_vector(F.array(*z_scores))
