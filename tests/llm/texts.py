"""Synthetic documents for the corpus tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at ``positions`` with tokens that never occur in generated text."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, texts):
    """Create a DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *column_names):
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
