"""Tests for the quality rules. The low-quality texts are deliberately corrupted."""

import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from lotflow.llm.quality_rules import (
    NgramRatios,
    Thresholds,
    fit_ngram_ratios,
    with_quality,
    remove_low_quality,
)
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    corpus,
    generate_text,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_NGRAM_RATIOS = NgramRatios((0,))


def test_metrics_match_brute_force_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "é\U0001f642",
        "#|",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text("long", 150_000),
        "same " * 100_000,
    ]
    rows = collect_sorted_by_id(
        with_quality(corpus(spark, texts), NEUTRAL_NGRAM_RATIOS)
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(by_hand.quality_measures, texts)
    )


def test_thresholds_are_inclusive(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    docs_df = corpus(
        spark,
        [make_text(0, 50), make_text(0, 49), make_text(30, 30), make_text(31, 30)],
    )
    assert collect_column(
        with_quality(docs_df, NEUTRAL_NGRAM_RATIOS, Thresholds(min_log_ratio=0)), "kept"
    ) == [True, False, True, False]
    assert not any(
        collect_column(
            with_quality(
                docs_df, NEUTRAL_NGRAM_RATIOS, Thresholds(min_log_ratio=0.001)
            ),
            "kept",
        )
    )


def test_scores_are_mean_log_ratios_and_filter_low_quality_text(spark):
    clean_texts = [generate_text(n, 200) for n in range(150)]
    texts = clean_texts + [
        generate_text(f"junk{n}", 200).replace(" ", noise)
        for n, noise in enumerate([" | ", "$$$ ", "!! "] * 8)
    ]
    docs_df = corpus(spark, texts)
    ratios = fit_ngram_ratios(docs_df, corpus(spark, clean_texts[:80]), buckets=4096)

    def get_ngram_buckets(text: str) -> list[int]:
        tokens = [token.encode() for token in re.findall(r"\w+|[^\w\s]+", text)]
        unigram_hashes = [xxh64_intdigest(token, 42) for token in tokens]
        return [
            value % 4096
            for value in [
                *unigram_hashes,
                *map(xxh64_intdigest, [*tokens[1:], b""], unigram_hashes),
            ]
        ]

    raw_counts, trusted_counts = (
        Counter(bucket for text in dataset for bucket in get_ngram_buckets(text))
        for dataset in (texts, clean_texts[:80])
    )

    def compute_log_ratio(bucket: int) -> float:
        smoothing = 4 / trusted_counts.total()
        return math.log(
            (trusted_counts[bucket] / trusted_counts.total() + smoothing)
            / (raw_counts[bucket] / raw_counts.total() + smoothing)
        )

    log_ratios = list(map(compute_log_ratio, range(4096)))
    expected = [
        sum(log_ratios[bucket] for bucket in doc_buckets) / len(doc_buckets)
        for doc_buckets in map(get_ngram_buckets, texts)
    ]
    assert collect_column(with_quality(docs_df, ratios), "log_ratio") == pytest.approx(
        expected, abs=1e-4
    )
    filtered_df = remove_low_quality(docs_df, ratios)
    assert collect_column(filtered_df, "doc_id") == list(range(150))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(filtered_df))


def test_only_base_rules_apply_without_trusted_text(spark):
    docs_df = corpus(
        spark, [generate_text(0, 60), generate_text(1, 60).replace(" ", " | "), None]
    )
    rows = collect_sorted_by_id(
        with_quality(docs_df, fit_ngram_ratios(docs_df, docs_df.limit(0)))
    )
    assert [(row["log_ratio"], row["kept"]) for row in rows] == [
        (0, True),
        (0, True),
        (0, False),
    ]
