import random

import numpy as np
import pytest

from lotflow.llm.decontamination import (
    MAX_BROADCAST_FINGERPRINTS,
    benchmark_overlap,
    remove_contaminated,
)
from lotflow.llm.hashing import winnow
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    corpus,
    make_document,
    generate_text,
    table,
)
from tests.support import setting, collect_tuples

BENCHMARK_ITEM = generate_text("item", 30)


def part(start: int, word_count: int) -> str:
    return " ".join(BENCHMARK_ITEM.split()[start : start + word_count])


def test_winnow_selects_leftmost_minimum_per_window():
    assert winnow(np.array([5, 3, 3, 9, 8, 7, 1]), 3).tolist() == [1, 1, 2, 5, 6]
    assert winnow(np.array([5, 3]), 3).tolist() == []


@pytest.mark.parametrize("max_broadcast", [0, 1_000_000])
def test_overlap_matches_brute_force(spark, max_broadcast):
    # With a two-word vocabulary, most k-grams are shared and most fingerprint matches are false positives.
    rng = random.Random(0)
    binary_texts = [
        " ".join(rng.choices(["no", "yes"], k=rng.randint(10, 60))) for _ in range(46)
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, generate_text("twin", 12)),
        (None, generate_text("unnamed", 10)),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "Two words"),
        (6, "中文"),
        (7, generate_text("seven", 7)),
        (8, "x"),
        *enumerate(binary_texts[:6], 20),
    ]
    texts = (
        [
            f"{generate_text(n, n)} {part(n, 10)} {generate_text(-n, 20 - n)}"
            for n in range(21)
        ]
        + binary_texts[6:]
        + EDGE_CASE_TEXTS
    )
    texts += [
        part(3, 9),
        part(3, 12).upper().replace(" ", ",\n_"),
        f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}",
        "中文 中文字",
        generate_text("long", 50_000),
    ]
    texts += [f"so {generate_text(seed, 12)}" for seed in ("twin", "unnamed", "seven")]
    with setting(spark, MAX_BROADCAST_FINGERPRINTS.key, max_broadcast):
        rows = collect_sorted_by_id(
            benchmark_overlap(corpus(spark, texts), table(spark, "benchmark", items))
        )
    ngram_index = by_hand.index_benchmark_ngrams(items)
    expected = [by_hand.find_benchmark_overlap(text, ngram_index) for text in texts]
    assert [
        (row["n_words"], row["hit_words"], row["item_ids"]) for row in rows
    ] == expected
    assert all(row["item_ids"] == [9, 10] for row in rows[:21])


@pytest.mark.parametrize("max_broadcast", [0, 1_000_000])
def test_frequent_ngram_is_detected_in_every_matching_document(spark, max_broadcast):
    docs = corpus(
        spark,
        [f"{doc_id} {part(0, 10 if doc_id % 4 else 9)}" for doc_id in range(1200)],
    )
    with setting(spark, MAX_BROADCAST_FINGERPRINTS.key, max_broadcast):
        overlap_df = benchmark_overlap(
            docs, table(spark, "benchmark", [(0, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)])
        )
    assert collect_column(overlap_df, "item_ids") == [
        [0, 1] if doc_id % 4 else [] for doc_id in range(1200)
    ]


def test_filters_rows_by_text_despite_duplicate_ids(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, part(0, 9)),
        (None, BENCHMARK_ITEM),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs = table(spark, "documents", [make_document(*row) for row in rows])
    clean_df = remove_contaminated(
        docs, table(spark, "benchmark", [(0, BENCHMARK_ITEM)])
    )
    assert collect_tuples(clean_df, "doc_id", "text") == [
        (1, part(0, 9)),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]


def test_empty_benchmark_has_no_overlap(spark):
    overlap_df = benchmark_overlap(
        corpus(spark, [BENCHMARK_ITEM, None]), table(spark, "benchmark", [])
    )
    assert collect_column(overlap_df, "hit_words") == [[], []]
