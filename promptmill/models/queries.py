"""Queries that fit and apply each model to a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag
from promptmill.functions.outcomes import is_success
from promptmill.models.failure_risk import FailureRiskModel
from promptmill.models.outcome_chain import predict_session_outcomes
from promptmill.models.prompt_types import predict_types
from promptmill.models.rater_effects import adjusted_ratings
from promptmill.models.rating_fill import predict_ratings
from promptmill.models.themes import discover_themes
from promptmill.models.training import sent_before
from promptmill.models.user_clusters import cluster_users
from promptmill.models.user_return import predict_returns
from promptmill.operators.cleaning import filter_timestamped
from promptmill.scaling.scratch import create_scratch_dir
from promptmill.sources.tables import read_log

# Predictive models train on prompts sent before this timestamp; the rest are held out for testing.
TRAINING_CUTOFF = datetime(2024, 4, 1)


def failure_risk_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a failure risk model, then reload it to score the held-out prompts."""
    log = filter_timestamped(read_log(spark, tables_dir))
    model_dir = create_scratch_dir(spark, "failure-model")
    FailureRiskModel.train(log.filter(sent_before(cutoff))).save(spark, model_dir)
    scored = FailureRiskModel.load(spark, model_dir).score(
        log.filter(~sent_before(cutoff))
    )
    return scored.select(
        "prompt_id", flag(~is_success()).alias("has_error"), "failure_probability"
    )


def rating_imputation_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each prompt's rating from outcome, latency and sentiment, and impute missing ones."""
    return predict_ratings(read_log(spark, tables_dir), cutoff).select(
        "prompt_id", "row_role", "given_rating", "predicted_rating", "filled_rating"
    )


def user_return_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning within 30 days of the cutoff, with actuals."""
    return predict_returns(read_log(spark, tables_dir), cutoff)


def prompt_type_classifier(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the type of every held-out or unlabeled prompt from its text."""
    log = read_log(spark, tables_dir)
    is_training_row = sent_before(cutoff) & F.isnotnull("prompt_type")
    predictions = predict_types(
        log.filter(is_training_row), log.filter(~is_training_row)
    )
    return predictions.select("prompt_id", "prompt_type", "predicted_type")


def user_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, success, rating and prompt length."""
    return cluster_users(read_log(spark, tables_dir))


def session_outcome_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the session outcome and remaining prompts for each prompt type and outcome."""
    return predict_session_outcomes(read_log(spark, tables_dir))


def rater_adjusted_prompt_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rating of each frequent prompt text, adjusted for rater bias."""
    return adjusted_ratings(read_log(spark, tables_dir))


def prompt_topic_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover ten topics in the prompt texts and report the share of each that keywords miss."""
    return discover_themes(read_log(spark, tables_dir))
