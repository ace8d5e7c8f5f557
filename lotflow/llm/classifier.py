"""A document classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and the character n-grams of words are hashed to rows of an embedding table. A
document is represented by the mean of its feature embeddings, and a softmax layer converts that to
class probabilities. Both layers are trained by stochastic gradient descent on a bounded sample.
Scoring is map-only.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, struct

from lotflow.llm.batches import make_batch_udf
from lotflow.llm.corpus import sanitised_text, with_struct_fields
from lotflow.llm.hashing import hash_to_buckets, chained
from lotflow.llm.sampling import balanced_sample, sample_texts
from lotflow.llm.subwords import (
    WordBatch,
    character_ngrams,
    softmax,
    sum_rows_by_group,
    whole_word_hashes,
    build_word_batch,
)
from lotflow.sources.scratch import materialise

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample has at most `max_rows` labelled rows and about `max_bytes` of untruncated texts."""

    max_rows: int = 20_000
    max_bytes: int = 8_000_000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 8
    learning_rate: float = 2.0
    # Small samples are trained for extra epochs to reach this many steps.
    min_steps: int = 5_000
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A trained model. `embeddings` has one row per hash bucket, and `output` has one column per class."""

    classes: list
    embeddings: np.ndarray
    output: np.ndarray


class _Features(NamedTuple):
    """Hash buckets for each vocabulary entry's subwords and each text's word bigrams."""

    entries: np.ndarray
    entry_buckets: np.ndarray
    pair_owners: np.ndarray
    pair_buckets: np.ndarray


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict `label` from text alone, joining `labels` to `docs` on `doc_id`.

    The sample is class-balanced. Null labels, labels of unknown documents and texts without words do not
    contribute to training, and duplicates count once. Training is deterministic for the same rows.
    """
    sampled_labels = balanced_sample(
        labels.select("doc_id", "label"), lit(1), config.max_rows
    )
    labelled = docs.select("doc_id", sanitised_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample_texts(materialise(labelled, "labelled"), config.max_bytes)
    classes = sorted({label for label, _ in sample})
    examples = [
        (*_bag_of_features(text, config.bucket_bits), classes.index(label))
        for label, text in sample
    ]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, len(classes))).astype(
        np.float32
    )
    if len(classes) > 1:
        _train_sgd(embeddings, output_weights, examples, config, rng)
    return Classifier(classes, embeddings, output_weights)


def with_class_score(
    docs: DataFrame, classifier: Classifier, label: object = 1
) -> DataFrame:
    """Add `score`, the probability that a document's class is `label`. Only the text is read.

    Null texts and texts without words get uniform class probabilities. If `label` was not seen in training, every score is 0.
    """
    if label not in classifier.classes:
        return docs.withColumn("score", lit(0.0))
    # The output layer is linear, so applying it before the mean gives the same scores for less work.
    bucket_logits = np.asfortranarray(classifier.embeddings @ classifier.output)
    class_index = classifier.classes.index(label)
    score_udf = make_batch_udf(
        lambda texts: softmax(mean_embeddings(texts, bucket_logits))[:, class_index],
        "double",
    )
    return with_struct_fields(docs, struct(score_udf(sanitised_text()).alias("score")))


def mean_embeddings(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return the mean feature embedding of each text, or zeros if it has no words."""
    batch = build_word_batch(texts)
    features = _extract_features(batch, len(embeddings).bit_length() - 1)
    entry_sums = sum_rows_by_group(
        embeddings, features.entry_buckets, features.entries, len(batch.vocabulary)
    )
    entry_sums = np.column_stack(
        [entry_sums, np.bincount(features.entries, minlength=len(entry_sums))]
    )
    text_sums = sum_rows_by_group(entry_sums, batch.entries, batch.owners, len(texts))
    totals = text_sums[:, :-1] + sum_rows_by_group(
        embeddings, features.pair_buckets, features.pair_owners, len(texts)
    )
    counts = text_sums[:, -1] + np.bincount(features.pair_owners, minlength=len(texts))
    return totals / np.maximum(counts, 1)[:, None]


def _extract_features(batch: WordBatch, bucket_bits: int) -> _Features:
    word_hashes = whole_word_hashes(batch.vocabulary)
    ngrams = [
        group
        for group in character_ngrams(batch.vocabulary, _LONGEST_NGRAM)
        if group.length >= _SHORTEST_NGRAM
    ]
    entries = np.concatenate(
        [np.arange(len(word_hashes)), *(group.words for group in ngrams)]
    )
    subword_hashes = np.concatenate([word_hashes, *(group.hashes for group in ngrams)])

    is_bigram = batch.owners[1:] == batch.owners[:-1]
    first = word_hashes[batch.entries[:-1][is_bigram]]
    second = word_hashes[batch.entries[1:][is_bigram]]
    # All repeated-word bigrams share a bucket, so repetition is detected even for words not seen in training.
    bigram_hashes = np.where(first == second, np.uint64(0), chained(first, second))
    text_indices = batch.owners[1:][is_bigram]
    return _Features(
        entries,
        hash_to_buckets(subword_hashes, bucket_bits),
        text_indices,
        hash_to_buckets(bigram_hashes, bucket_bits),
    )


def _bag_of_features(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    batch = build_word_batch(pa.array([text]))
    features = _extract_features(batch, bucket_bits)
    counts = np.concatenate(
        [
            np.bincount(batch.entries)[features.entries],
            np.ones(len(features.pair_buckets)),
        ]
    )
    buckets, inverse = np.unique(
        np.concatenate([features.entry_buckets, features.pair_buckets]),
        return_inverse=True,
    )
    return buckets, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
        np.float32
    )


def _train_sgd(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    examples: list[tuple],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy one document at a time, with a learning rate that decays linearly to 0."""
    epochs = max(config.epochs, -(-config.min_steps // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, learning_rate in zip(
        order, np.linspace(config.learning_rate, 0, len(order), dtype=np.float32)
    ):
        buckets, frequencies, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        step = -learning_rate * softmax(doc_embedding @ output_weights)
        step[label] += learning_rate
        embeddings[buckets] = vectors + np.outer(frequencies, output_weights @ step)
        output_weights += np.outer(doc_embedding, step)
