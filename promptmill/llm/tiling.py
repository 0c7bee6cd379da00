"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993)."""

from collections import defaultdict, deque

import numpy as np

from promptmill.llm.batches import lengths_to_offsets
from promptmill.llm.words import rolling_hashes


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, ...]]:
    """Return matches of at least ``min_match`` token hashes as (pattern start, text start, length).

    Repeatedly marks the longest common run of unmarked tokens in both sequences. Ties are broken
    by earliest position in the pattern, then in the text. The longest match length is found by
    binary search, so the runtime is near-linear even for texts that repeat a single token.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while length := _longest_match_length(*sequences, min_match, length - 1):
        tiles += _mark_matches(*sequences, length)
    return tiles


class _TokenSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of ``length`` unmarked tokens."""
        marked_prefix_sum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sum[length:] == marked_prefix_sum[:-length]
        )
        return starts, rolling_hashes(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        No tile is shorter than the window, so checking the two endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, low: int, high: int
) -> int:
    """Return the length of the longest common unmarked run within the bounds, or 0 if none."""
    longest, length = 0, high
    while low <= high:
        if np.isin(pattern.free_windows(length)[1], text.free_windows(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[tuple[int, ...]]:
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(array.tolist() for array in text.free_windows(length))
    ):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(array.tolist() for array in pattern.free_windows(length))
    ):
        while text_starts_by_hash[window_hash] and pattern.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_slice] == text.tokens[text_slice]).all()
            ):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append((start, text_start, length))
    return tiles
