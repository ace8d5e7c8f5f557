from itertools import combinations

import numpy as np
import pytest

from lotflow.llm.minhash import BLOCK_WORDS, LshBands
from lotflow.llm.passages import PassageRules, deduplicate_passages
from lotflow.settings import MAX_BROADCAST_ROWS
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import setting


def test_lsh_bands_are_tuned_to_meet_target_recall():
    bands = LshBands(threshold=0.8, recall=0.998, permutations=80)
    assert (bands.count, bands.rows) == (16, 5)
    # Two 90-element sets sharing 80 are exactly at the Jaccard threshold; sets sharing 10 are far below it.
    hash_sets = np.random.default_rng(0).integers(
        2**64, size=(3000, 170), dtype=np.uint64
    )
    similar_collisions = [
        (bands.buckets(hashes[:90]) == bands.buckets(hashes[10:100])).any()
        for hashes in hash_sets
    ]
    dissimilar_collisions = [
        (bands.buckets(hashes[:90]) == bands.buckets(hashes[80:])).any()
        for hashes in hash_sets
    ]
    assert (
        np.mean(similar_collisions) >= 0.995 and np.mean(dissimilar_collisions) <= 0.001
    )
    with pytest.raises(ValueError, match="recall"):
        LshBands(threshold=0.5, recall=0.9999, permutations=4)


@pytest.mark.parametrize(
    ("block_words", "max_broadcast_rows"), [(10_000, 1_000_000), (400, 0)]
)
def test_paragraph_clusters_match_brute_force_with_skewed_buckets(
    spark, tiny_slices, block_words, max_broadcast_rows
):
    # Each text is an edit of an earlier one, so many similar pairs do not include the bucket's pivot.
    texts = [generate_text(seed, 100) for seed in range(2)]
    for n in range(160):
        texts.append(apply_random_edits(texts[n // 4], n, 1 + n % 3))
    # Excerpts are as long as these texts, so only paragraph-level deduplication can remove anything.
    rules = PassageRules(min_words=100, excerpt_words=100)
    with setting(spark, BLOCK_WORDS.key, block_words), setting(
        spark, MAX_BROADCAST_ROWS.key, max_broadcast_rows
    ):
        deduplicated_texts = collect_column(
            deduplicate_passages(corpus(spark, texts), rules), "text"
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if by_hand.jaccard(texts[a], texts[b]) >= 0.8
    ]
    component_ids = by_hand.smallest_connected(range(len(texts)), edges)
    assert deduplicated_texts == [
        text if component_ids[doc_id] == doc_id else ""
        for doc_id, text in enumerate(texts)
    ]
    assert 20 < deduplicated_texts.count("") < 140


def test_keeps_one_paragraph_from_group_too_large_for_one_task(spark):
    texts = [f"{generate_text('common', 99)} {doc_id}" for doc_id in range(900)]
    rules = PassageRules(min_words=100, excerpt_words=100)
    assert (
        collect_column(deduplicate_passages(corpus(spark, texts), rules), "text")
        == [texts[0]] + [""] * 899
    )


def test_single_repeated_word_yields_one_excerpt():
    _, starts, lengths, _ = PassageRules().outline("again " * 5000)
    assert (starts.tolist(), lengths.tolist()) == ([0], [4990])


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    paragraph = generate_text("paragraph", 120)
    passage = generate_text("passage", 50)
    boilerplate = generate_text("stock", 39)
    texts = [
        f"{boilerplate}\n{paragraph}\n{generate_text(0, 70)} {passage} {generate_text(1, 70)}",
        f"Título \U0001f642\n{apply_random_edits(paragraph, 0, 2).upper()}\nlast line",
        f"{generate_text(2, 60)}\nbetween\n{generate_text(2, 60)}",
        f"{boilerplate}\nunlike {generate_text(3, 200)}",
        *(
            f"{generate_text(n, 80)} {passage.replace(' ', chr(10), n)} {generate_text(-n, 80)}"
            for n in range(10, 30)
        ),
        generate_text("long", 60_000),
        generate_text("long", 60_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(deduplicate_passages(corpus(spark, texts)))
    expected = [
        texts[0],
        "Título \U0001f642\nlast line",
        f"{generate_text(2, 60)}\nbetween\n",
        texts[3],
    ]
    assert [row["text"] for row in rows[:4]] == expected
    assert rows[1]["removed_spans"] == [{"start": 9, "end": len(texts[1]) - 10}]
    for text, row in zip(texts[4:24], rows[4:24]):
        [span] = row["removed_spans"]
        assert 40 <= row["n_removed_words"] <= 53
        assert generate_text("passage", 40)[-100:] in text[
            span["start"] : span["end"]
        ].replace("\n", " ")
    assert [row["text"] for row in rows[24:]] == [texts[24], "", *EDGE_CASE_TEXTS]
    for text, row in zip(texts, rows):
        assert (
            len(by_hand.words(text))
            == len(by_hand.words(row["text"])) + row["n_removed_words"]
        )
        assert row["n_chars"] == (None if text is None else len(row["text"]))
