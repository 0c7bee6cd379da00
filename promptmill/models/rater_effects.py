"""Prompt ratings adjusted for rater bias (users who consistently rate high or low).

A rating is modelled as the global mean plus a user effect and a text effect, with a ridge penalty
on both. Given the user effects, each text effect is a regularised mean. Substituting it leaves one
sparse linear system in the user effects, which is solved by conjugate gradients with two joins per
iteration. Alternating least squares would converge slowly where one user dominates one text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.models.rating_fill import valid_rating
from promptmill.operators.cleaning import add_clean_text, filter_known_users
from promptmill.scaling.scratch import materialize, materialize_as_parquet
from promptmill.scaling.skew import HotGroups

_TOLERANCE = 1e-10
_MAX_STEPS = 500


def adjusted_ratings(
    log: DataFrame, penalty: float = 5.0, min_ratings: int = 5
) -> DataFrame:
    """Return the raw and bias-adjusted mean rating per cleaned prompt with enough valid ratings."""
    user_text_stats = materialize(
        add_clean_text(filter_known_users(log).filter(valid_rating().isNotNull()))
        .groupBy("user_id", "prompt_text_clean")
        .agg(F.count("*").alias("n"), F.sum("feedback_rating").alias("total"))
        .withColumn("text", F.unhex(F.sha2("prompt_text_clean", 256)))
    ).filter("prompt_text_clean <> ''")
    global_mean = F.lit(
        user_text_stats.selectExpr("sum(total) / sum(n)").first()[0]
    ).cast("double")
    text_stats = materialize(
        user_text_stats.groupBy("text", "prompt_text_clean")
        .agg(
            F.sum("n").alias("ratings"),
            F.sum("total").alias("sum"),
            F.count("*").alias("raters"),
        )
        .withColumn("shrinkage", 1 / (F.col("ratings") + penalty))
        .withColumn("surplus", F.col("sum") - global_mean * F.col("ratings"))
    )
    hot_users = HotGroups.of(user_text_stats, ["user_id"])
    hot_texts = HotGroups.of(user_text_stats, ["text"])
    edges = materialize(
        hot_texts.join(
            user_text_stats.drop("prompt_text_clean"),
            text_stats.drop("prompt_text_clean"),
            "inner",
        )
    )

    equations = _build_user_equations(edges.withColumn("mean", global_mean), penalty)
    shared_edges = edges.filter("raters > 1").select(
        "user_id", "text", "n", "shrinkage"
    )
    user_effects = _solve_user_effects(
        equations,
        materialize_as_parquet(shared_edges, "shared-texts"),
        hot_users,
        hot_texts,
    )
    has_min_ratings = F.col("ratings") >= min_ratings
    user_effect_sums = (
        hot_users.join(edges.filter(has_min_ratings), user_effects, "inner")
        .groupBy("text")
        .agg(F.expr("sum(n * effect) AS explained"))
    )
    return (
        text_stats.filter(has_min_ratings)
        .join(user_effect_sums, "text")
        .select(
            "prompt_text_clean",
            "ratings",
            F.expr("sum / ratings AS avg_rating"),
            (global_mean + F.expr("(surplus - explained) * shrinkage")).alias(
                "adjusted_rating"
            ),
        )
    )


def _build_user_equations(edges: DataFrame, penalty: float) -> DataFrame:
    """Compute each user's right-hand side and diagonal entry, with and without shared texts.

    Most texts have a single rater. They are included in ``own_weight``, so the solver does not
    need to iterate over them.
    """
    penalised_count = F.sum("n") + penalty
    text_correction = F.expr("n * shrinkage * n")
    return edges.groupBy("user_id").agg(
        F.expr("sum(total - n * (mean + surplus * shrinkage)) AS residual"),
        (penalised_count - F.sum(text_correction)).alias("diagonal"),
        (
            penalised_count
            - F.sum(F.when(F.col("raters") == 1, text_correction).otherwise(0))
        ).alias("own_weight"),
    )


def _solve_user_effects(
    equations: DataFrame,
    shared_edges: DataFrame,
    hot_users: HotGroups,
    hot_texts: HotGroups,
) -> DataFrame:
    """Solve for the user effects by conjugate gradients with a Jacobi (diagonal) preconditioner.

    Only four sums are collected to the driver per iteration.
    """
    state = equations.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    initial_error = None
    for _ in range(_MAX_STEPS):
        state = materialize_as_parquet(
            _apply_system_matrix(state, shared_edges, hot_users, hot_texts),
            "user-effects",
        )
        error, curvature, cross_term, image_sq_norm = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(direction * image)",
            "sum(residual * image / diagonal)",
            "sum(image * image / diagonal)",
        ).first()
        if not error:
            return state.select("user_id", "effect")
        initial_error = initial_error or error
        step_size = error / curvature
        next_error = error - 2 * step_size * cross_term + step_size**2 * image_sq_norm
        residual = F.col("residual") - F.col("image") * step_size
        direction = F.col("direction")
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual,
                "direction": residual / F.col("diagonal")
                + direction * (next_error / error),
            }
        ).drop("image")
        if next_error <= initial_error * _TOLERANCE**2:
            return state.select("user_id", "effect")
    raise ArithmeticError(f"The user effects did not settle within {_MAX_STEPS} steps")


def _apply_system_matrix(
    state: DataFrame,
    shared_edges: DataFrame,
    hot_users: HotGroups,
    hot_texts: HotGroups,
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector."""
    text_shifts = (
        hot_users.join(shared_edges, state.select("user_id", "direction"), "inner")
        .groupBy("text")
        .agg(F.expr("sum(n * shrinkage * direction) AS shift"))
    )
    coupling_terms = (
        hot_texts.join(shared_edges, text_shifts, "inner")
        .groupBy("user_id")
        .agg(F.expr("sum(n * shift) AS pull"))
    )
    return state.join(coupling_terms, "user_id", "left").selectExpr(
        *state.columns, "own_weight * direction - zeroifnull(pull) AS image"
    )
