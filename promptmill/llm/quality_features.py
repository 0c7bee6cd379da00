"""Feature extraction for the two co-training views: text content, and metadata with layout."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import xxhash

from promptmill.llm.words import CharacterLookupTable, code_points, split_words

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "newline",
    "pause",
    "emphasis",
    "symbol",
)
_WORD_HASH_BUCKETS = 128
_SOURCE_HASH_BUCKETS = 64
_LANGUAGE_HASH_BUCKETS = 16
# Scales log-transformed sizes to the range of the other features, which are fractions.
_LOG_SCALE = 0.25

CONTENT_WIDTH = len(_CHARACTER_CLASSES) ** 2 + _WORD_HASH_BUCKETS + 2
METADATA_WIDTH = _SOURCE_HASH_BUCKETS + _LANGUAGE_HASH_BUCKETS + 4


def extract_content_features(texts: Sequence[str]) -> np.ndarray:
    """Return square-rooted frequencies of character-class bigrams, hashed words and repetitions."""
    char_classes = CharacterLookupTable(_kind, np.uint8)(
        code_points("\n".join(["", *texts, ""]))
    )
    bigrams = char_classes[:-1] * len(_CHARACTER_CLASSES) + char_classes[1:]
    bigram_counts = np.array([len(text) + 1 for text in texts])

    words = split_words(texts, verbatim=True)
    word_counts = words.counts()
    doc_indices = words.owners()
    is_repeated_word = (words.hashes[1:] == words.hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    trigram_starts, trigrams = words.runs(3)
    trigrams = np.sort(
        doc_indices[trigram_starts] << 40 | (trigrams >> 24).astype(np.int64)
    )
    repeat_doc_indices = [
        doc_indices[1:][is_repeated_word],
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40,
    ]
    frequencies = [
        _normalized_histograms(bigrams, bigram_counts, len(_CHARACTER_CLASSES) ** 2),
        _normalized_histograms(
            (words.hashes % _WORD_HASH_BUCKETS).astype(np.uint8),
            word_counts,
            _WORD_HASH_BUCKETS,
        ),
        *(
            np.bincount(indices, minlength=len(texts)) / np.maximum(word_counts, 1)
            for indices in repeat_doc_indices
        ),
    ]
    return np.sqrt(np.column_stack(frequencies))


def extract_metadata_features(
    texts: Sequence[str], sources: Sequence[str | None], languages: Sequence[str | None]
) -> np.ndarray:
    """Return one-hot hashed source and language, plus log-scaled layout features.

    The layout features are text length, newline count, space count and maximum line length.
    """
    layout = [
        (len(text), text.count("\n"), text.count(" "), max(map(len, text.split("\n"))))
        for text in texts
    ]
    return np.column_stack(
        [
            _one_hot(sources, _SOURCE_HASH_BUCKETS),
            _one_hot(languages, _LANGUAGE_HASH_BUCKETS),
            _LOG_SCALE * np.log1p(layout),
        ]
    )


def _normalized_histograms(
    values: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a normalized histogram per text, where text i has the next ``counts[i]`` values."""
    flat_bins = np.repeat(np.arange(len(counts)) * num_bins, counts) + values
    histograms = np.bincount(flat_bins, minlength=len(counts) * num_bins).reshape(
        -1, num_bins
    )
    return histograms / np.maximum(counts, 1)[:, None]


def _one_hot(values: Sequence[str | None], num_buckets: int) -> np.ndarray:
    buckets = [
        xxhash.xxh64_intdigest((value or "").encode()) % num_buckets for value in values
    ]
    return np.eye(num_buckets)[buckets]


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        char_class = "upper" if category == "Lu" else "lower"
    elif character.isspace():
        char_class = "newline" if character == "\n" else "space"
    elif category[0] == "N":
        char_class = "digit"
    else:
        char_class = (
            "pause"
            if character in ".,;:。、"
            else "emphasis" if character in "!?" else "symbol"
        )
    return _CHARACTER_CLASSES.index(char_class)
