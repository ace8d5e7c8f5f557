import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotflow.llm import simhash
from lotflow.llm.components import EDGES_PER_TASK, connected_components
from lotflow.settings import MAX_BROADCAST_ROWS
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    make_document,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import setting, collect_tuples


def signed(values) -> list[int]:
    return np.array(list(values), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("links_per_task", [150, 1_000_000])
def test_connected_components_of_path_star_clique_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(500)),
        *((-7, leaf) for leaf in range(1000, 1400)),
        *combinations(range(2000, 2020), 2),
    ]
    edges += [
        (rng.randrange(3000, 3900), rng.randrange(3000, 3900)) for _ in range(600)
    ] + [(9000, 9000), (1, 0)]
    with setting(spark, EDGES_PER_TASK.key, links_per_task):
        actual = collect_tuples(
            connected_components(spark.createDataFrame(edges, "one long, other long")),
            "node",
            "component",
        )
    expected = by_hand.smallest_connected(
        {node for edge in edges for node in edge}, edges
    )
    assert [node for node, _ in actual] == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_embedding_counts_set_bits_per_segment(spark):
    rng = random.Random(2)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(200)]
    df = spark.createDataFrame(pa.table(dict(zip("ab", map(signed, zip(*pairs))))))
    distance = simhash.manhattan_distance(
        simhash.segment_counts(col("a")), simhash.segment_counts(col("b"))
    )
    counts = np.array(
        [
            [
                [(value >> shift & 3).bit_count() for shift in range(0, 64, 2)]
                for value in pair
            ]
            for pair in pairs
        ]
    )
    expected = abs(counts[:, 0] - counts[:, 1]).sum(axis=1).tolist()
    assert [row[0] for row in df.select(distance).collect()] == expected


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_range_join_returns_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(simhash, "_POINTS_PER_SALT", 4)
    rng = random.Random(3)
    centres = [0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(150)
    ] + [0b1111, 0b11]
    fingerprints = {centre ^ mask for centre in centres for mask in flip_masks}
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_bits
    ]
    expected = {tuple(sorted(signed(pair))) for pair in similar_pairs}
    df = spark.createDataFrame(pa.table({"value": signed(fingerprints) * 2}))
    assert collect_tuples(
        simhash.find_similar_fingerprint_pairs(df, max_bits)
    ) == sorted(expected)


def test_splitting_skewed_cell_preserves_all_pairs(spark, tiny_slices):
    # Segments 01 and 10 have the same bit count, so all these fingerprints have the same embedding.
    fingerprints = [
        sum(segment << 2 * index for index, segment in enumerate(segments))
        for segments in product((1, 2), repeat=9)
    ]
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    with setting(spark, "spark.sql.shuffle.partitions", 64):
        assert (
            collect_tuples(
                simhash.find_similar_fingerprint_pairs(
                    spark.createDataFrame(pa.table({"value": fingerprints})), 2
                )
            )
            == expected
        )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_near_duplicate_groups_match_brute_force(
    spark, tiny_slices, max_broadcast_rows
):
    originals = [generate_text(seed, 900) for seed in range(6)]
    texts = (
        [apply_random_edits(originals[n % 6], n, n % 5) for n in range(90)]
        + [originals[0].upper()] * 50
        + EDGE_CASE_TEXTS
    )
    with setting(spark, MAX_BROADCAST_ROWS.key, max_broadcast_rows):
        rows = collect_sorted_by_id(simhash.near_duplicate_groups(corpus(spark, texts)))
    fingerprints = dict(enumerate(map(by_hand.simhash, texts)))
    expected_groups = by_hand.simhash_groups(fingerprints)
    assert [row["fingerprint"] for row in rows] == signed(fingerprints.values())
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected_groups
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected_groups.items()
    )


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (7, None),
        (8, " "),
    ]
    deduplicated_df = simhash.remove_near_duplicates(
        table(spark, "documents", [make_document(*row) for row in rows])
    )
    expected = [(2, a), (2, b), (None, c), (None, d), (7, None)]
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
