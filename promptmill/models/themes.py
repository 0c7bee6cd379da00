"""Unsupervised discovery of prompt themes, without a keyword list.

Prompts are short, so two on the same theme often share no words, and clustering their bag-of-words
vectors directly works poorly. They are first projected onto the principal directions of word
co-occurrence (latent semantic analysis) and clustered in that space. All words of all prompts are
used.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.numeric import share
from promptmill.functions.outcomes import success_rate
from promptmill.functions.text import words
from promptmill.models.training import add_cluster, fit_k_means
from promptmill.operators.cleaning import add_clean_text, fill_ratings
from promptmill.operators.features import add_text_features
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize, materialize_as_parquet

# Number of buckets that words are hashed into.
_NUM_HASH_BUCKETS = 2**16
# Smoothing term: words with a document frequency below this fraction count as about equally rare.
_RARE_SHARE = 0.01
_SUBSPACE_ITERATIONS = 6
_MIN_LIFT = 1.2
_NUM_TOP_WORDS = 10
_PROMPTS_PER_TASK = 250_000


def discover_themes(
    log: DataFrame, themes: int = 10, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per theme, ranked by prompt count, with its top words and outcome metrics.

    ``unflagged_share`` is the fraction of a theme's prompts that match none of the fixed keyword
    lists. Each prompt is counted once; those with no words are grouped under a null ``theme_id``.
    """
    num_prompts = log.count()
    tokenized = add_text_features(add_clean_text(fill_ratings(log)), rules).withColumn(
        "words", F.array_distinct(words("prompt_text_clean"))
    )
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(_NUM_HASH_BUCKETS))
    )
    prompts = tokenized.select(
        "words",
        F.array_distinct(buckets).alias("slots"),
        F.expr(
            "has_code_keywords OR is_help_request OR is_creative_request AS flagged"
        ),
        "completion_status",
        "feedback_rating",
    )
    embedded = _add_embedding(
        materialize_as_parquet(prompts, "words"), num_prompts, themes, seed
    )
    has_words = F.size("words") > 0
    clustered = add_cluster(
        embedded, fit_k_means(embedded.filter(has_words), themes, seed), "cluster"
    )
    assignments = clustered.withColumn("cluster", F.when(has_words, F.col("cluster")))
    assignments = materialize(assignments.drop("features"))
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("prompts"),
        (F.count("*") / num_prompts).alias("prompt_share"),
        share(~F.col("flagged")).alias("unflagged_share"),
        success_rate(rules).alias("success_rate"),
        F.avg("feedback_rating").alias("avg_rating"),
    )
    volume_window = Window.orderBy(
        F.isnull("cluster"), F.desc("prompts"), "typical_words"
    )
    theme_id = F.when(F.isnotnull("cluster"), F.row_number().over(volume_window))
    return cluster_stats.join(
        _top_words_by_cluster(assignments, cluster_stats), "cluster", "left"
    ).select(
        theme_id.alias("theme_id"),
        "typical_words",
        *cluster_stats.drop("cluster").columns,
    )


def _add_embedding(
    prompts: DataFrame, num_prompts: int, dimensions: int, seed: int
) -> DataFrame:
    """Add ``features``, the L2-normalised latent semantic embedding of each prompt.

    The components are computed by subspace iteration, with one pass over the prompts per
    iteration. Tasks only emit a matrix of bounded size, with at most one row per hash bucket.
    """
    spark = prompts.sparkSession
    bucket_counts = (
        prompts.select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    doc_freqs = bucket_counts["count"].to_numpy()
    weights = np.zeros((_NUM_HASH_BUCKETS, 1))
    # Inverse document frequency, with extra damping so common words don't dominate the components.
    weights[bucket_counts["slot"].to_numpy(), 0] = np.log(
        (num_prompts + 1) / doc_freqs
    ) / np.sqrt(doc_freqs + _RARE_SHARE * num_prompts)

    def project(buckets: pa.ListArray, loadings: np.ndarray) -> np.ndarray:
        """Average the loadings of each prompt's words, so that all prompts have equal weight."""
        row_ids = buckets.value_parent_indices().to_numpy()
        bucket_ids = buckets.flatten().to_numpy()
        sums = [
            np.bincount(row_ids, column[bucket_ids], len(buckets))
            for column in loadings.T
        ]
        return (
            np.column_stack(sums)
            / np.maximum(buckets.value_lengths().to_numpy(), 1)[:, None]
        )

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        loadings = spark.sparkContext.broadcast(
            np.asfortranarray(weights * basis, np.float32)
        )
        col_names = [f"x{i}" for i in range(basis.shape[1])]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(loadings.value.shape[::-1])
            for (buckets,) in (batch.columns for batch in batches):
                row_ids = buckets.value_parent_indices().to_numpy()
                bucket_ids = buckets.flatten().to_numpy()
                for row, scores in zip(sums, project(buckets, loadings.value).T):
                    row += np.bincount(bucket_ids, scores[row_ids], len(row))
            nonzero_buckets = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_buckets, *sums[:, nonzero_buckets]], ["slot", *col_names]
            )

        schema = ", ".join(["slot long", *(f"{name} double" for name in col_names)])
        by_bucket = (
            prompts.select("slots")
            .mapInArrow(compute_partial_sums, schema)
            .groupBy("slot")
        )
        buckets, *columns = (
            column.to_numpy() for column in by_bucket.sum(*col_names).toArrow().columns
        )
        product = np.zeros_like(basis)
        product[buckets] = np.column_stack(columns)
        return weights * product

    product = (
        np.random.default_rng(seed).normal(size=(_NUM_HASH_BUCKETS, 3 * dimensions))
        * weights
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        product = multiply_by_covariance(np.linalg.qr(product).Q)
    components = np.linalg.svd(product, full_matrices=False).U[:, :dimensions]
    loadings = spark.sparkContext.broadcast(weights * components)

    def embed(buckets: pa.Array) -> pa.Array:
        vectors = project(buckets, loadings.value)
        vectors /= np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return pa.array(list(vectors), pa.list_(pa.float64()))

    embedding = F.arrow_udf(embed, "array<double>")("slots")
    embedded = materialize(
        _repartition_if_needed(prompts, num_prompts)
        .withColumn("point", embedding)
        .drop("slots")
    )
    # Mean-centre the embeddings so that prompts made mostly of filler words don't cluster together.
    centroid = embedded.agg(
        *(F.zeroifnull(F.avg(F.get("point", i))) for i in range(dimensions))
    )
    offset = F.zip_with(
        "point", F.lit(list(centroid.first())), lambda x, mean: x - mean
    )
    centred = embedded.withColumn("point", array_to_vector(offset))
    return (
        Normalizer(inputCol="point", outputCol="features")
        .transform(centred)
        .drop("point")
    )


def _repartition_if_needed(prompts: DataFrame, num_prompts: int) -> DataFrame:
    """Repartition the Parquet-backed prompts if they have too few partitions for their row count.

    Spark splits files by compressed size, but a decompressed prompt with its embedding is several
    times larger, and k-means keeps the partitioning of its input.
    """
    num_partitions = math.ceil(num_prompts / _PROMPTS_PER_TASK)
    if num_partitions <= prompts.rdd.getNumPartitions():
        return prompts
    # The file row index salts duplicate prompts and is deterministic across task retries.
    indexed = prompts.withColumn("_place", F.col("_metadata.row_index"))
    return indexed.repartition(num_partitions, "_place", "slots").drop("_place")


def _top_words_by_cluster(
    assignments: DataFrame, cluster_stats: DataFrame
) -> DataFrame:
    """Return the words that are frequent in each cluster and have high lift over the whole log."""
    lift = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("word"))
        / F.col("prompt_share")
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        -F.col("count") * F.log("lift"), "word"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return (
        assignments.select("cluster", F.explode("words").alias("word"))
        .groupBy("cluster", "word")
        .count()
        .join(F.broadcast(cluster_stats), "cluster")
        .withColumn("lift", lift)
        .filter((F.col("count") > 1) & (F.col("lift") >= _MIN_LIFT))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _NUM_TOP_WORDS)
        .groupBy("cluster")
        .agg(F.array_join(ranked_words["word"], ", ").alias("typical_words"))
    )
