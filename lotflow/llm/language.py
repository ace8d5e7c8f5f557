"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams, whole-word hash and lexicon membership. Learned
transition weights use neighbouring words to resolve ambiguity, and forward-backward computes each
word's marginal probabilities given the whole text, so the language can switch at any word.

Corpora are labelled per document, not per word, so the CRF is trained on synthetic sequences spliced
from a bounded sample of documents with different labels. Prediction is map-only.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotflow.llm.batches import SLICE_BYTES, make_batch_udf
from lotflow.llm.corpus import WORD_PATTERN, sanitised_text, with_struct_fields
from lotflow.llm.hashing import hash_to_buckets
from lotflow.llm.sampling import sample_texts
from lotflow.llm.subwords import (
    character_ngrams,
    softmax,
    sum_rows_by_group,
    whole_word_hashes,
    build_word_batch,
)

UNDETERMINED = "und"

_WORD = re.compile(WORD_PATTERN)
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"

_BUCKET_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS = 200

_STEPS = 150
_SEQUENCES_PER_STEP = 64
_SEQUENCE_WORDS = 40
_SWITCH_PROBABILITY = 0.03
_LEARNING_RATE = 0.3


class _Features(NamedTuple):
    """Sparse features in coordinate format: word `words[n]` has feature `numbers[n]`."""

    words: np.ndarray
    numbers: np.ndarray


@dataclass
class LanguageModel:
    """CRF model. `weights` has a row per hashed feature, then a row per lexicon, and a column per language."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> _Features:
        hashes = whole_word_hashes(words)
        feature_groups = [
            (np.arange(len(words)), hash_to_buckets(hashes, _BUCKET_BITS))
        ]
        for ngrams in character_ngrams(words, _LONGEST_AFFIX + 1):
            is_feature = ngrams.is_affix | (ngrams.length <= _LONGEST_NGRAM)
            feature_groups.append(
                (
                    ngrams.words[is_feature],
                    hash_to_buckets(ngrams.hashes[is_feature], _BUCKET_BITS),
                )
            )
        for feature_id, lexicon in enumerate(self.lexicons, 2**_BUCKET_BITS):
            word_indices = np.flatnonzero(
                lexicon.take(lexicon.searchsorted(hashes), mode="clip") == hashes
            )
            feature_groups.append(
                (word_indices, np.full(len(word_indices), feature_id))
            )
        return _Features(*map(np.concatenate, zip(*feature_groups)))

    def predict(self, texts: pa.Array) -> list[tuple]:
        """Return each text's most likely language, expected fraction of words in that language, and spans."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not self.languages:
            return results
        batch = build_word_batch(texts)
        vocabulary, has_letter = _normalise_words(batch.vocabulary)
        word_indices = np.flatnonzero(has_letter[batch.entries])
        features = self.features(vocabulary)
        emissions = softmax(
            sum_rows_by_group(
                self.weights, features.numbers, features.words, len(vocabulary)
            )
        )
        lengths = np.bincount(batch.owners[word_indices], minlength=len(texts))
        marginals, _ = forward_backward(
            emissions.astype(np.float32)[batch.entries[word_indices]],
            lengths,
            self.transitions,
        )

        ends = lengths.cumsum()
        text_offsets = batch.owners.searchsorted(np.arange(len(texts)))
        for i in np.flatnonzero(lengths):
            text_slice = slice(ends[i] - lengths[i], ends[i])
            scores = marginals[text_slice].mean(axis=0, dtype=float)
            spans = self._spans(
                texts[i].as_py(),
                marginals[text_slice].argmax(axis=1),
                word_indices[text_slice] - text_offsets[i],
            )
            results[i] = self.languages[scores.argmax()], min(scores.max(), 1.0), spans
        return results

    def _spans(
        self, text: str, labels: np.ndarray, word_indices: np.ndarray
    ) -> list[tuple]:
        switches = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        word_starts = (
            [match.start() for match in _WORD.finditer(text)] if len(switches) else []
        )
        boundaries = [
            0,
            *(word_starts[index] for index in word_indices[switches]),
            len(text),
        ]
        return list(
            zip(
                boundaries,
                boundaries[1:],
                (self.languages[label] for label in labels[[0, *switches]]),
            )
        )


def fit_language_model(
    docs: DataFrame, max_training_bytes: int = 4_000_000, seed: int = 0
) -> LanguageModel:
    """Fit the CRF to the `text` and `lang` of a sample of `docs` by gradient ascent on the conditional likelihood.

    The sample contains whole texts totalling about `max_training_bytes`, split evenly across languages.
    Rows with no language or no letters are ignored, and duplicates count once.
    """
    sample = sample_texts(
        docs.select(col("lang").alias("label"), sanitised_text().alias("text")),
        max_training_bytes,
    )
    words_by_language = _words_by_language(sample)
    top_words = (
        Counter(words).most_common(_LEXICON_WORDS)
        for words in words_by_language.values()
    )
    lexicons = [
        pa.array([word for word, _ in word_counts]) for word_counts in top_words
    ]
    n_languages = len(words_by_language)
    model = LanguageModel(
        languages=list(words_by_language),
        lexicons=[np.sort(whole_word_hashes(lexicon)) for lexicon in lexicons],
        weights=np.zeros(
            (2**_BUCKET_BITS + n_languages, n_languages), np.float32, order="F"
        ),
        transitions=np.zeros((n_languages, n_languages), np.float32),
    )
    if n_languages > 1:
        _train(model, list(words_by_language.values()), np.random.default_rng(seed))
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `lang_spans`, which segment the text by language.

    Only `text` is read. Null texts, texts without letters, and all texts scored by a model with no
    languages get "und", score 0 and no spans. Ties are broken alphabetically by language.
    """
    # Memory use per slice grows with the number of languages.
    slice_bytes = SLICE_BYTES // max(len(model.languages) // 4, 1)
    return with_struct_fields(
        docs,
        make_batch_udf(model.predict, _PREDICTION_SCHEMA, slice_bytes)(
            sanitised_text()
        ),
    )


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    `emissions` holds the exponentiated per-word label scores of several concatenated sequences. Each time
    step is vectorised across sequences, so the longest sequence determines the number of iterations.
    """
    # Pack words in time-major order, longest sequences first, so each step is a contiguous block of rows.
    starts = (lengths.cumsum() - lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.bincount(lengths, minlength=1).cumsum()[:-1]
    step_offsets = batch_sizes.cumsum() - batch_sizes
    step_indices = np.arange(len(batch_sizes)).repeat(batch_sizes)
    sequence_ranks = np.arange(len(emissions)) - step_offsets[step_indices]
    packed_order = starts[sequence_ranks] + step_indices
    steps = list(
        zip(
            step_offsets[:-1].tolist(),
            step_offsets[1:].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    exp_transitions = np.exp(transitions).astype(emissions.dtype)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    packed_emissions = emissions[packed_order]
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)
    for prev_offset, offset, count in steps:
        block = forward[offset : offset + count]
        block *= forward[prev_offset : prev_offset + count] @ exp_transitions
        block /= block @ ones
    for prev_offset, offset, count in reversed(steps):
        block = (
            backward[offset : offset + count]
            * packed_emissions[offset : offset + count]
        ) @ exp_transitions.T
        backward[prev_offset : prev_offset + count] = block / (block @ ones)

    has_prev = step_indices > 0
    src_scores = forward[
        step_offsets[step_indices[has_prev] - 1] + sequence_ranks[has_prev]
    ]
    dst_scores = (backward * packed_emissions)[has_prev]
    expected_counts = exp_transitions * (
        src_scores.T
        @ (dst_scores / (((src_scores @ exp_transitions) * dst_scores) @ ones))
    )
    forward *= backward
    marginals = np.empty_like(forward)
    marginals[packed_order] = forward / (forward @ ones)
    return marginals, expected_counts


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words without digits or punctuation, and a mask of those containing a letter."""
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    return (
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", ""),
        has_letter,
    )


def _words_by_language(sample: list[tuple]) -> dict[str, np.ndarray]:
    texts_by_language = defaultdict(list)
    for language, text in sample:
        texts_by_language[language].append(text)
    words_by_language = {}
    for language, texts in texts_by_language.items():
        batch = build_word_batch(pa.array(texts))
        vocabulary, has_letter = _normalise_words(batch.vocabulary)
        if has_letter.any():
            words_by_language[language] = vocabulary.to_numpy(zero_copy_only=False)[
                batch.entries[has_letter[batch.entries]]
            ]
    return words_by_language


def _sample_mixed_language_batch(
    words_by_label: list[np.ndarray], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample the words and labels of one mini-batch as runs of consecutive words, each from a random language."""
    words = []
    labels = []
    n_words = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    while len(words) < n_words:
        label = rng.integers(len(words_by_label))
        start = rng.integers(len(words_by_label[label]))
        run = words_by_label[label][start : start + rng.geometric(_SWITCH_PROBABILITY)]
        words.extend(run)
        labels.extend([label] * len(run))
    return pa.array(words[:n_words]), np.array(labels[:n_words]).reshape(
        _SEQUENCES_PER_STEP, _SEQUENCE_WORDS
    )


def _train(
    model: LanguageModel, words_by_label: list[np.ndarray], rng: np.random.Generator
) -> None:
    """Train `model` in place with AdaGrad. Each gradient is the observed minus the expected feature counts."""
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    lengths = np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)
    for _ in range(_STEPS):
        words, labels = _sample_mixed_language_batch(words_by_label, rng)
        features = model.features(words)
        emissions = softmax(
            sum_rows_by_group(
                model.weights, features.numbers, features.words, len(words)
            )
        )
        marginals, expected_counts = forward_backward(
            emissions, lengths, model.transitions
        )
        observed_counts = np.zeros_like(expected_counts)
        np.add.at(observed_counts, (labels[:, :-1], labels[:, 1:]), 1)
        residuals = np.eye(len(words_by_label))[labels.ravel()] - marginals
        gradients = (
            sum_rows_by_group(
                residuals, features.words, features.numbers, len(model.weights)
            ),
            observed_counts - expected_counts,
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
