"""SimHash near-duplicate detection, using a segment-popcount embedding for the similarity search.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit segments.
Flipping a bit changes one coordinate by 1, so Manhattan distance is a lower bound on Hamming distance.

The range join divides the coordinates into blocks. Two points at most d apart differ in at most d
blocks, so they share a cell in at least one grid, where each grid is keyed on all but d blocks.
Candidate pairs in a cell are filtered by the lower bound and then verified on their fingerprints. There
are no false negatives. At d = 2, an unrelated pair shares a cell with probability about 2 in a billion.

Fingerprints are deduplicated before the join. Skewed cells are counted in slices and salted for the
join, which distributes their comparisons over many tasks.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lotflow.llm.batches import make_row_udf
from lotflow.llm.components import with_component_leader
from lotflow.llm.corpus import (
    broadcast_if_small,
    join_on_row_key,
    row_key,
    unique_column_name,
    sanitised_text,
)
from lotflow.operators.windows import build_ordered_groups, total
from lotflow.sources.scratch import materialise

_SEED = 42
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BLOCKS = 8
# The low bits of a cell id hold the grid index; there are at most 70 grids.
_GRID_BITS = 7
# Skewed cells are salted so that each task compares about this many points with the rest of the cell.
_POINTS_PER_SALT = 256


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `max_bits` are connected, and `component_id` is the smallest
    `doc_id` in the connected component; it is null only if all of the component's ids are null. Null
    texts and texts without words have fingerprint 0 and are matched like any other.
    """
    return _with_group_leader(docs, shingle_words, max_bits).select(
        "member.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep only the first row of each of the `near_duplicate_groups`, dropping its exact duplicates too.

    The lookup table only holds rows that have duplicates, so it scales with their number, not the corpus size.
    """
    is_first = (col("member") == col("leader")).alias("is_first")
    row_counts_df = (
        _with_group_leader(docs, shingle_words, max_bits)
        .groupBy(col("member").alias("row"), is_first)
        .count()
    )
    duplicates_df = materialise(
        row_counts_df.filter(~col("is_first") | (col("count") > 1)), "surplus"
    )
    unique_leaders_df = join_on_row_key(
        docs, broadcast_if_small(duplicates_df.select("row")), "left_anti"
    )
    duplicate_leader_keys_df = duplicates_df.filter("is_first").select("row")
    if duplicate_leader_keys_df.isEmpty():
        return unique_leaders_df
    key_col = unique_column_name(docs)
    duplicate_leaders_df = join_on_row_key(
        docs, broadcast_if_small(duplicate_leader_keys_df), "left_semi"
    )
    return unique_leaders_df.union(
        duplicate_leaders_df.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer. A bit is set if it is set in over half the shingle hashes.

    Shingles are `shingle_words` consecutive words, or all words if there are fewer, with A-Z lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_similar_fingerprint_pairs(
    fingerprints_df: DataFrame, max_bits: int
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance `max_bits` once. Expects one long column."""
    if not 0 <= max_bits < _BLOCKS:
        raise ValueError(f"max_bits must be between 0 and {_BLOCKS - 1}")
    grid_masks = _grid_masks(max_bits)
    collisions_df = _find_cell_collisions(
        materialise(fingerprints_df.toDF("one").distinct(), "points"), grid_masks
    )

    left = col("one")
    right = col("other")
    point = segment_counts(col("one"))
    n_salts = ceil(col("crowd") / _POINTS_PER_SALT)
    left_df = collisions_df.select(
        "cell", left, point.alias("here"), pmod(xxhash64(left), n_salts).alias("salt")
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    right_df = collisions_df.select(
        "cell", left.alias("other"), point.alias("there"), all_salts.alias("salt")
    )

    left_point = col("here")
    right_point = col("there")
    is_candidate = (left < right) & (
        manhattan_distance(left_point, right_point) <= max_bits
    )
    is_match = bit_count(left.bitwiseXOR(right)) <= max_bits
    # A similar pair collides in most grids; emit it only from the first to avoid duplicates.
    shared_grids = (
        when(left_point.bitwiseXOR(right_point).bitwiseAND(mask) == 0, grid)
        for grid, mask in enumerate(grid_masks)
    )
    is_first_grid = coalesce(*shared_grids) == col("cell").bitwiseAND(2**_GRID_BITS - 1)
    return (
        left_df.join(right_df, ["cell", "salt"])
        .filter(is_candidate & is_match & is_first_grid)
        .select(left, right)
    )


def segment_counts(fingerprints: Column) -> Column:
    """Compute the embedding, packed into a long. Each segment holds its popcount in unary: 00, 01 or 11."""
    low, high = (
        bits.bitwiseAND(_LOW_BITS)
        for bits in (fingerprints, shiftrightunsigned(fingerprints, 1))
    )
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def manhattan_distance(point: Column, other: Column) -> Column:
    """Return the Manhattan distance between two `segment_counts`. In unary, this is the popcount of their XOR."""
    return bit_count(point.bitwiseXOR(other))


def _grid_masks(max_bits: int) -> list[int]:
    """Return one bitmask per grid, as a signed long, selecting the coordinates that identify its cells."""
    blocks = [
        sum(0b11 << 2 * segment for segment in range(block_index, _SEGMENTS, _BLOCKS))
        for block_index in range(_BLOCKS)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, _BLOCKS - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_cell_collisions(
    fingerprints_df: DataFrame, grid_masks: list[int]
) -> DataFrame:
    """Return each fingerprint (`one`) with every `cell` it shares with another, and that cell's size (`crowd`)."""
    point = segment_counts(col("one"))
    cells = (
        shiftleft(xxhash64(point.bitwiseAND(mask)), _GRID_BITS) + grid
        for grid, mask in enumerate(grid_masks)
    )
    cells_df = fingerprints_df.select("one", explode(array(*cells)).alias("cell"))
    counts_df = (
        build_ordered_groups(cells_df, ["cell"], ["one"])
        .overall(crowd=total(lit(1)))
        .rows
    )
    return materialise(counts_df.filter(col("crowd") > 1), "cells")


def _with_group_leader(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    node = make_row_udf(partial(fingerprint, shingle_words=shingle_words), "long")(
        sanitised_text().cast("binary")
    )
    members_df = materialise(
        docs.select(row_key().alias("member"), node.alias("node")), "fingerprints"
    )
    return with_component_leader(
        members_df, find_similar_fingerprint_pairs(members_df.select("node"), max_bits)
    )
