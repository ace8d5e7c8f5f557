"""MinHash LSH banding, with exact verification of the texts that collide in a band.

A skewed bucket can hold a large share of all texts, so its candidate pairs are never expanded into rows:

1. Compare each text with its bucket's pivot. This connects most near-duplicate clusters.
2. Split a bucket into blocks if its non-pivot texts still span several components. Each task takes a
   pair of blocks, compares only texts that are not yet connected, and returns just the edges needed
   to connect them. Blocks of the bucket's largest component are never paired with each other.

The resulting connected components are identical to those from verifying every candidate pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from lotflow.llm.batches import make_row_udf
from lotflow.llm.components import connected_components
from lotflow.llm.hashing import MULTIPLIER
from lotflow.operators.windows import (
    max_agg,
    min_agg,
    build_ordered_groups,
    join_skewed_lookup,
)
from lotflow.settings import Setting
from lotflow.sources.scratch import materialise

# Target number of words per block when splitting a large bucket.
BLOCK_WORDS = Setting("spark.lotflow.blockWords", 10_000)

_SHINGLE_BATCH_SIZE = 4096


class LshBands:
    """The most selective LSH banding of `permutations` hashes that achieves `recall` at similarity `threshold`."""

    def __init__(self, threshold: float, recall: float, permutations: int):
        for rows in range(permutations, 0, -1):
            self.rows, self.count = rows, permutations // rows
            if self.collision_chance(threshold) >= recall:
                break
        else:
            raise ValueError(
                f"{permutations} permutations cannot reach a recall of {recall} at {threshold}"
            )
        rng = np.random.RandomState(0)
        self._scales, self._shifts = (
            rng.randint(2**32, size=(2, self.count * self.rows), dtype=np.uint32) | 1
        )
        self._row_weights = (
            rng.randint(2**64, size=(self.count, self.rows), dtype=np.uint64) | 1
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count

    def buckets(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return one bucket ID per band. `shingle_hashes` must not be empty."""
        hashes = ((shingle_hashes * MULTIPLIER) >> np.uint64(32)).astype(np.uint32)[
            :, None
        ]
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        signature = np.minimum.reduce(
            [(batch * self._scales + self._shifts).min(axis=0) for batch in batches]
        )
        return (
            (signature.reshape(self.count, self.rows) * self._row_weights)
            .sum(axis=1)
            .view(np.int64)
        )


@dataclass(frozen=True)
class Jaccard:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least `threshold`."""

    shingle_words: int
    threshold: float

    def links_among(self, texts: list[dict]) -> list[tuple[int, int]]:
        """Use union-find to return a minimal set of edges connecting the `component`s of texts with similar `words`."""
        shingle_ids: dict[tuple, int] = {}
        shingle_sets = [
            (text["component"], self._shingles(text["words"], shingle_ids))
            for text in texts
        ]
        parents = {component: component for component, _ in shingle_sets}

        def find_root(node: int) -> int:
            while parents[node] != node:
                parents[node] = node = parents[parents[node]]
            return node

        edges = []
        for (left, left_shingles), (right, right_shingles) in combinations(
            shingle_sets, 2
        ):
            if find_root(left) != find_root(right) and self._are_similar(
                left_shingles, right_shingles
            ):
                parents[find_root(right)] = find_root(left)
                edges.append((left, right))
        return edges

    def _shingles(self, text: bytes, shingle_ids: dict[tuple, int]) -> set[int]:
        words = text.split()
        shingles = zip(*(words[offset:] for offset in range(self.shingle_words)))
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        }

    def _are_similar(self, left: set[int], right: set[int]) -> bool:
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= self.threshold
        )


def find_verified_edges(
    banded: DataFrame, fetch_texts: Callable[[DataFrame], DataFrame], jaccard: Jaccard
) -> DataFrame:
    """Return edges that connect, directly or transitively, every pair of similar texts sharing a bucket.

    `banded` has each text's `node` and `buckets`; exact duplicates share a node. `fetch_texts` takes a
    DataFrame of colliding `node`s and returns each with its space-separated `words` and word count, `size`.
    """
    entries = banded.select("node", explode("buckets").alias("bucket"))
    node = col("node")
    bucket_bounds = build_ordered_groups(entries, ["bucket"], [node]).overall(
        pivot=min_agg(node), last=max_agg(node)
    )
    collisions = (
        bucket_bounds.rows.filter(col("pivot") != col("last"))
        .select("bucket", "node", "pivot")
        .distinct()
    )
    collisions = materialise(collisions, "collisions")
    texts = materialise(
        fetch_texts(collisions.select("node").distinct()), "colliding-texts"
    )
    non_pivots = collisions.filter(col("node") != col("pivot"))

    def verify_candidates(groups: DataFrame) -> DataFrame:
        edges = make_row_udf(
            jaccard.links_among, "array<struct<one: long, other: long>>"
        )("texts")
        return groups.select(inline(edges))

    pivot_edges = materialise(
        verify_candidates(_pair_with_pivots(non_pivots, texts)), "pivot-links"
    )
    with_components = texts.join(connected_components(pivot_edges), "node", "left")
    with_components = with_components.withColumn(
        "component", coalesce("component", "node")
    )
    return pivot_edges.unionByName(
        verify_candidates(_candidate_block_pairs(non_pivots, with_components))
    )


def _pair_with_pivots(entries: DataFrame, texts: DataFrame) -> DataFrame:
    def key_texts_by(join_key: str) -> DataFrame:
        return texts.select(
            "node", struct(col("node").alias("component"), "words")
        ).toDF(join_key, f"of_{join_key}")

    pairs = (
        entries.select("node", "pivot")
        .distinct()
        .join(key_texts_by("node"), "node")
        .join(key_texts_by("pivot"), "pivot")
    )
    return pairs.select(array("of_pivot", "of_node").alias("texts"))


def _candidate_block_pairs(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the `texts` of each pair of blocks in a bucket that may contain a missing edge."""
    block_words = BLOCK_WORDS.value(entries.sparkSession)
    # Cap each text's load at half a block; otherwise a few long texts would create many empty blocks.
    load = least(col("size") / block_words, lit(0.5)).alias("load")
    members = entries.join(texts.select("node", "component", load), "node").drop(
        "pivot"
    )
    members = materialise(members, "bucket-members")
    block_layout = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            max_by("component", "load").alias("largest"),
            ceil(F.max("load")).alias("inner_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .filter(col("components") > 1)
    )
    block_layout = materialise(block_layout, "blocks")
    candidates = join_skewed_lookup(
        members, block_layout, "bucket", spread_by="node"
    ).dropna(subset="largest")

    # Outer blocks (outside the largest component) are numbered first and pair with all blocks; inner ones only with outer.
    is_inner = col("component") == col("largest")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    block = when(is_inner, n_outer + pmod("node", n_inner)).otherwise(
        pmod("node", n_outer)
    )
    paired_blocks = array_remove(
        sequence(lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1),
        block,
    )
    return (
        candidates.select(
            "bucket",
            "node",
            "component",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .join(texts.select("node", "words"), "node")
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list(struct("component", "words")).alias("texts"))
    )
