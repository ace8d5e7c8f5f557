"""Vectorized extraction of words and character n-grams from batches of texts into NumPy arrays.

Features are computed once per distinct word in a batch, not once per occurrence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotflow.llm.hashing import chained, word_hashes

_BOUNDARY = " "


class WordBatch(NamedTuple):
    """Dictionary-encoded words in text order. Word n is `vocabulary[entries[n]]` and belongs to text `owners[n]`."""

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray


class Ngrams(NamedTuple):
    """Character n-grams of a single length. An affix is an n-gram that includes a word boundary."""

    length: int
    words: np.ndarray
    hashes: np.ndarray
    is_affix: np.ndarray


def build_word_batch(texts: pa.Array) -> WordBatch:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    text_indices = word_lists.value_parent_indices().filter(is_word)
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def whole_word_hashes(words: pa.Array) -> np.ndarray:
    return word_hashes(words.cast(pa.binary()).to_numpy(zero_copy_only=False))


def character_ngrams(words: pa.Array, max_length: int) -> Iterator[Ngrams]:
    """Yield the n-grams of 1 to `max_length` characters, padding each word with a boundary marker on both sides."""
    padded_text = _BOUNDARY.join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    is_boundary = code_points == ord(_BOUNDARY)
    word_indices = is_boundary.cumsum(dtype=np.int32) - 1
    yield Ngrams(
        1,
        word_indices[~is_boundary],
        code_points[~is_boundary],
        is_boundary[~is_boundary],
    )

    hashes = code_points
    within_word = np.ones(len(code_points), bool)
    for length in range(2, min(max_length, len(code_points)) + 1):
        hashes = chained(hashes[:-1], code_points[length - 1 :])
        within_word = within_word[:-1]
        starts = np.flatnonzero(within_word)
        yield Ngrams(
            length,
            word_indices[starts],
            hashes[starts],
            is_boundary[starts] | is_boundary[starts + length - 1],
        )
        within_word = within_word & ~is_boundary[length - 1 :]


def sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the `matrix` rows selected by `row_indices`, grouped by `group_ids`."""
    return np.column_stack(
        [
            np.bincount(group_ids, column[row_indices], group_count)
            for column in matrix.T
        ]
    ).astype(float)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
