"""Keyword-based topic tagging for prompts."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from promptmill.functions.text import clean_text, contains_any
from promptmill.operators.cleaning import add_clean_text
from promptmill.scaling.scratch import materialize
from promptmill.scaling.skew import salted_join

MAX_INLINED_KEYWORDS = 250
_KEYWORD_PREFIX_LENGTH = 4


def tag_topics(log: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add ``topics``, the sorted names of the matching topics, and ``topic_count``.

    ``keywords`` has the columns ``topic`` and ``keyword``. A topic matches if one of its cleaned
    keywords is a substring of the cleaned prompt. Up to ``MAX_INLINED_KEYWORDS`` keywords are
    inlined as literals to avoid a join; larger lists are joined, with the same result.
    """
    valid_keywords = (
        keywords.select("topic", clean_text("keyword").alias("keyword"))
        .filter("topic IS NOT NULL AND keyword <> ''")
        .distinct()
    )
    cleaned_df = add_clean_text(log)
    keyword_rows = valid_keywords.take(MAX_INLINED_KEYWORDS + 1)
    if len(keyword_rows) <= MAX_INLINED_KEYWORDS:
        matched_df = _match_inline(cleaned_df, keyword_rows)
    else:
        matched_df = _match_by_join(cleaned_df, valid_keywords)
    return matched_df.withColumns(
        {"topics": F.array_join("_topics", ","), "topic_count": F.size("_topics")}
    ).drop("_topics")


def _match_inline(cleaned_df: DataFrame, keywords: list[Row]) -> DataFrame:
    keywords_by_topic = defaultdict(list)
    for topic, keyword in sorted(keywords):
        keywords_by_topic[topic].append(keyword)
    text = F.col("prompt_text_clean")
    matches = [
        F.when(contains_any(text, terms), topic)
        for topic, terms in keywords_by_topic.items()
    ]
    return cleaned_df.withColumn(
        "_topics", F.array_compact(F.array(*matches).cast("array<string>"))
    )


def _match_by_join(cleaned_df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each distinct text's n-grams to keyword prefixes, then check for the full keyword."""
    keyword_prefixes = keywords.withColumn(
        "anchor", F.left("keyword", F.lit(_KEYWORD_PREFIX_LENGTH))
    )
    text = F.col("prompt_text_clean")
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _KEYWORD_PREFIX_LENGTH + 1)
    ]
    distinct_texts = materialize(cleaned_df.select(text).distinct())
    text_ngrams = distinct_texts.withColumn(
        "anchor", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    topics = (
        salted_join(text_ngrams, keyword_prefixes, ["anchor"], "inner")
        .filter(text.contains(F.col("keyword")))
        .groupBy(text)
        .agg(F.sort_array(F.collect_set("topic")).alias("_topics"))
    )
    tagged_df = salted_join(cleaned_df, topics, ["prompt_text_clean"])
    return tagged_df.withColumn("_topics", F.coalesce("_topics", F.array()))
