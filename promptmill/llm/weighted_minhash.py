"""Weighted MinHash and Jaccard similarity via improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from promptmill.llm.words import mix64

_KEY_BATCH_SIZE = 128
_UNIFORM_BITS = 21


def compute_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` hashes for a weighted set of 64-bit ``keys``.

    Two sets match at each position with probability equal to their weighted Jaccard similarity.
    Random values are derived by hashing the key and sample index, so no shared tables are needed.
    """
    sample_indices = np.arange(num_hashes)
    salts = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))[:, None]
    min_log_ranks = np.full(num_hashes, np.inf)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = slice(start, start + _KEY_BATCH_SIZE)
        hashes = mix64(keys[batch] ^ salts)
        secondary_hashes = mix64(hashes)
        width = -np.log(_hash_to_uniform(hashes, 0) * _hash_to_uniform(hashes, 1))
        shift = _hash_to_uniform(hashes, 2)
        scale = -np.log(
            _hash_to_uniform(secondary_hashes, 0)
            * _hash_to_uniform(secondary_hashes, 1)
        )
        step = np.floor(np.log(weights[batch], dtype=np.float32) / width + shift)
        log_ranks = np.log(scale) - width * (step - shift + 1)
        min_indices = sample_indices, log_ranks.argmin(axis=1)
        is_new_min = log_ranks[min_indices] < min_log_ranks
        min_log_ranks[is_new_min] = log_ranks[min_indices][is_new_min]
        signature[is_new_min] = (
            hashes[min_indices] + step[min_indices].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return mix64(signature)


def compute_band_hashes(
    keys: np.ndarray, weights: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Compute one signed hash per LSH band of ``band_size`` samples. Bands share no hashes."""
    signature = compute_minhash_signature(keys, weights, num_bands * band_size)
    return signature.reshape(num_bands, band_size).sum(axis=1).view(np.int64)


def intersection_weight(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted Jaccard numerator: the sum of the minimum weight of each shared key."""
    _, indices, other_indices = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    return float(np.minimum(weights[indices], other_weights[other_indices]).sum())


def _hash_to_uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of three independent bit fields of each 64-bit hash to a uniform value in (0, 1)."""
    values = (hashes >> (field_index * _UNIFORM_BITS)).astype(np.int32) & (
        (1 << _UNIFORM_BITS) - 1
    )
    return (values.astype(np.float32) + 0.5) * 2.0**-_UNIFORM_BITS
