"""64-bit hashes of words and word n-grams, deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio. It mixes bits well and is odd, so multiplication is invertible mod 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def chained(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence with the hash of its next element."""
    mixed = prefix_hashes * MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + next_hashes


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of `length` elements. Returns an empty array if the input is shorter."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, length):
        ngrams = chained(ngrams, hashes[offset : offset + count])
    return ngrams


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties.

    The selection depends only on the window's content, so texts that share a window also share its
    fingerprint (Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually select the same position.
    """
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window_size)
    return windows.argmin(axis=1) + np.arange(len(windows))


def hash_to_buckets(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    return ((hashes * MULTIPLIER) >> np.uint64(64 - bucket_bits)).astype(np.int32)
