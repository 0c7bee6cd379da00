"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from promptmill.llm.batches import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_CHARS = 1 << 17
# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within the text that contains the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        hashes = rolling_hashes(self.hashes, n)
        text_indices = self.owners()
        ngram_starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[n - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]


class CharacterLookupTable:
    """A lookup table that memoizes a per-character function and applies it to code point arrays."""

    def __init__(self, func: Callable[[str], int], dtype: type):
        self._function = func
        self._values = np.zeros(0x110000, dtype)
        self._known = np.zeros(0x110000, bool)
        self._learn(np.arange(0x100))

    def __call__(self, codepoints: np.ndarray) -> np.ndarray:
        non_latin1 = codepoints[codepoints >= 0x100]
        self._learn(np.unique(non_latin1[~self._known[non_latin1]]))
        return self._values.take(codepoints)

    def _learn(self, codepoints: np.ndarray) -> None:
        values = [self._function(chr(codepoint)) for codepoint in codepoints.tolist()]
        self._values[codepoints] = np.array(values, self._values.dtype)
        self._known[codepoints] = True


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window, in time independent of its size."""
    num_windows = len(values) - window_size + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _hash_base_powers(1, len(values)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:num_windows])
        * _hash_base_powers(-1, num_windows)
    )


def split_words(texts: Sequence[str], verbatim: bool = False) -> TokenizedTexts:
    """Tokenize ``texts`` into case-insensitive sequences of letters, marks and digits.

    With ``verbatim``, split on whitespace only and preserve case and punctuation.
    """
    lookup_table = CharacterLookupTable(
        _verbatim_char_hash if verbatim else _casefolded_char_hash, np.uint64
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    chunk_bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_CHARS)) + 1),
        len(texts),
    ]
    max_chunk_chars = int(np.diff(offsets[chunk_bounds]).max()) + 2
    powers = _hash_base_powers(1, max_chunk_chars), _hash_base_powers(
        -1, max_chunk_chars
    )
    chunks = [
        _split_chunk(
            texts[start:end],
            offsets[start : end + 1] - offsets[start],
            lookup_table,
            *powers,
        )
        for start, end in pairwise(chunk_bounds)
    ]
    hashes, starts, ends, counts = map(np.concatenate, zip(*chunks))
    return TokenizedTexts(hashes, starts, ends, lengths_to_offsets(counts))


def _split_chunk(
    texts: Sequence[str],
    offsets: np.ndarray,
    lookup_table: CharacterLookupTable,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return word hashes, starts, ends and counts for a chunk of texts sized for the CPU cache."""
    codepoints = code_points(f" {' '.join(texts)} ")
    char_hashes = lookup_table(codepoints)
    is_word_char = char_hashes != 0
    is_joinable = is_word_char
    if codepoints.max() >= _UNSPACED_SCRIPT_RANGES[0][0]:
        for first, last in _UNSPACED_SCRIPT_RANGES:
            is_joinable = is_joinable & ((codepoints < first) | (codepoints > last))
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary)
    ends = np.flatnonzero(is_word_char[:-1] & is_boundary)
    char_hashes *= powers[: len(char_hashes)]
    prefix_sums = np.cumsum(char_hashes)
    hashes = mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    text_offsets = np.repeat(offsets[:-1], counts)
    return (
        hashes,
        (starts - text_offsets).astype(np.int32),
        (ends - text_offsets).astype(np.int32),
        counts,
    )


def _hash_base_powers(sign: int, count: int) -> np.ndarray:
    """Return the hash base raised to ``sign``, ``2 * sign`` and so on, modulo 2**64."""
    return np.cumprod(np.full(count, pow(_HASH_BASE, sign, 1 << 64), np.uint64))


def _casefolded_char_hash(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return xxhash.xxh64_intdigest(character.casefold().encode()) if is_word_char else 0


def _verbatim_char_hash(character: str) -> int:
    return 0 if character.isspace() else xxhash.xxh64_intdigest(character.encode())
