"""Classify prompts by type from their text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.functions.text import words
from promptmill.operators.cleaning import add_clean_text
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join, shuffle_partition_count

_SMOOTHING = 0.1
_PREFIX_WORDS = 4
_DISTINCT_TEXTS_PER_TASK = 100_000


def predict_types(
    training_df: DataFrame, prompts: DataFrame, broadcast_rows: int = 200_000
) -> DataFrame:
    """Add ``predicted_type`` to ``prompts``, training on the ``prompt_type`` of ``training_df``.

    Uses naive Bayes. The terms are the text's words plus its prefix n-grams, since a prompt usually
    states its intent first. The model is a table keyed by term and type, so neither is limited in
    cardinality. A text is scored against the types that share a term with it, falling back to the
    most frequent type. The prediction is null only if there is no training data.

    Up to ``broadcast_rows`` model rows, those of the most frequent terms, are broadcast. Only the
    remaining terms need a shuffle join. This setting doesn't affect the predictions.
    """
    type_counts = training_df.groupBy("prompt_type").agg(F.count("*").alias("examples"))
    majority_class = type_counts.orderBy(F.desc("examples"), "prompt_type").first()
    if majority_class is None:
        return prompts.withColumn("predicted_type", F.lit(None).cast("string"))
    text_hash = F.unhex(F.sha2("prompt_text_clean", 256))
    hashed_prompts = add_clean_text(prompts).withColumn("_wording", text_hash)
    text_terms = materialize_as_parquet(
        _extract_terms(hashed_prompts.dropDuplicates(["_wording"]), "_wording"), "terms"
    )
    # Score every in-vocabulary term as unseen for the type, then add the log-likelihood gain of
    # the terms that did occur with it.
    scores = _sum_term_gains(
        text_terms, _compute_term_weights(training_df, type_counts), broadcast_rows
    )
    known_term_count = F.expr("sum(terms) OVER (PARTITION BY _wording)")
    score = F.col("log_prior") + known_term_count * F.col("log_unseen") + F.col("gain")
    predictions = (
        scores.withColumn("loss", F.round(-score, 9))
        .groupBy("_wording")
        .agg(F.min(F.struct("loss", "prompt_type"))["prompt_type"].alias("_best"))
    )
    predicted_type = F.coalesce("_best", F.lit(majority_class.prompt_type)).alias(
        "predicted_type"
    )
    joined = salted_join(
        hashed_prompts, materialize_as_parquet(predictions, "predictions"), ["_wording"]
    )
    return joined.select(*prompts.columns, predicted_type)


def _sum_term_gains(
    text_terms: DataFrame, weights: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Sum ``gain`` and ``terms`` for each distinct text and type that share a term.

    A frequent term has a row for nearly every type, so a shuffle join would move one row per word
    and type for every text. These terms are instead broadcast and aggregated within each partition.
    """

    def sum_by_text_and_type(matches: DataFrame) -> DataFrame:
        grouped = matches.groupBy("_wording", "prompt_type", "log_prior", "log_unseen")
        return grouped.agg(F.sum("gain").alias("gain"), F.sum("terms").alias("terms"))

    frequencies = weights.select("uses").orderBy(F.desc("uses"))
    first_excluded = frequencies.limit(broadcast_rows + 1).offset(broadcast_rows)
    is_common = F.col("uses") > (first_excluded.agg(F.max("uses")).first()[0] or 0)
    common_weights = weights.filter(is_common)
    rare_weights = weights.filter(~is_common)

    num_partitions = max(
        shuffle_partition_count(text_terms.sparkSession),
        text_terms.count() // _DISTINCT_TEXTS_PER_TASK,
    )
    terms = _explode_terms(text_terms.repartition(num_partitions, "_wording"))
    common_gains = sum_by_text_and_type(terms.join(F.broadcast(common_weights), "term"))
    remaining_terms = _explode_terms(text_terms).join(
        F.broadcast(common_weights.filter("terms = 1")), "term", "left_anti"
    )
    rare_gains = salted_join(remaining_terms, rare_weights, ["term"], "inner").select(
        *common_gains.columns
    )
    return sum_by_text_and_type(
        common_gains.union(rare_gains).repartition(num_partitions, "_wording")
    )


def _compute_term_weights(training_df: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Compute the model weights, with one row per co-occurring term and type.

    ``uses`` is the term's document frequency across all types. ``terms`` is 1 in exactly one row
    per term and 0 in the others.
    """
    occurrences = _explode_terms(
        _extract_terms(add_clean_text(training_df), "prompt_type")
    )
    counts = materialize_as_parquet(
        occurrences.groupBy("term", "prompt_type").count(), "term-counts"
    )
    first_type = F.min("prompt_type").alias("first")
    frequency = F.sum("count").alias("uses")
    vocabulary = materialize_as_parquet(
        counts.groupBy("term").agg(first_type, frequency), "known"
    )
    smoothed_total = F.sum("count") + _SMOOTHING * vocabulary.count()
    type_stats = counts.groupBy("prompt_type").agg(
        F.log(_SMOOTHING / smoothed_total).alias("log_unseen")
    )
    type_stats = materialize_as_parquet(
        type_stats.join(type_counts, "prompt_type"), "types"
    )
    weights = salted_join(
        counts.join(vocabulary, "term"), type_stats, ["prompt_type"], sized_by=counts
    )
    weights = weights.select(
        "term",
        "uses",
        "prompt_type",
        "log_unseen",
        F.log("examples").alias("log_prior"),
        F.log1p(F.col("count") / _SMOOTHING).alias("gain"),
        (F.col("prompt_type") == F.col("first")).cast("long").alias("terms"),
    )
    return materialize_as_parquet(weights, "term-weights")


def _extract_terms(prompts: DataFrame, key: str) -> DataFrame:
    prefixes = [
        F.concat_ws(" ", F.lit("^"), F.slice("words", 1, length))
        for length in range(1, _PREFIX_WORDS + 1)
    ]
    terms = F.array_distinct(F.concat("words", F.array(*prefixes)))
    tokenized = prompts.select(key, words("prompt_text_clean").alias("words"))
    return tokenized.select(key, terms.alias("terms"))


def _explode_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("term", F.explode_outer("terms")).drop("terms")
