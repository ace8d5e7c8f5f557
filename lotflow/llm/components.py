"""Find the connected components of a graph of any size and shape by iterative contraction.

Each task contracts a bounded subset of the edges to the roots of their local components. If a node
gets different roots in different tasks, edges between those roots form the next, smaller graph.
Each contraction emits one row per node regardless of degree, so hubs and giant components create no
hot keys. Root selection is re-randomised each round, so even a long path shrinks by a constant factor.

Every round is materialised in the shared scratch folder, so losing an executor reruns only its own tasks.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
)

from lotflow.llm.hashing import MULTIPLIER, chained
from lotflow.operators.windows import join_skewed_lookup
from lotflow.settings import Setting
from lotflow.sources.scratch import materialise

# The number of edges that one task holds in memory at a time, at about 150 bytes each.
EDGES_PER_TASK = Setting("spark.lotflow.linksPerTask", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in `edges`, a DataFrame with two long columns.

    A component's ID is one of its nodes, not necessarily the smallest.
    """
    per_task = EDGES_PER_TASK.value(edges.sparkSession)
    edges = materialise(edges.toDF("one", "other").distinct(), "links")
    levels = []
    while edge_count := edges.count():
        contract = partial(_find_local_roots, per_task=per_task, draw=len(levels))
        local_roots = edges.coalesce(ceil(edge_count / per_task)).mapInArrow(
            contract, "node long, root long"
        )
        level = materialise(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
        )
        parent = array_min("roots")
        levels.append(level.select("node", parent.alias("component")))
        root_edges = level.select(
            parent.alias("one"), explode(array_remove("roots", parent)).alias("other")
        )
        edges = materialise(root_edges.distinct(), "links")

    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = join_skewed_lookup(
            level,
            components.toDF("component", "merged_into"),
            "component",
            spread_by="node",
        )
        relabelled = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        components = materialise(relabelled, "components")
    return components


def with_component_leader(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `leader`, the minimum `member` among the rows whose `node` is the same or connected by `edges`.

    `members` is read more than once, so it should be materialised.
    """
    nodes = members.groupBy("node").agg(
        F.min("member").alias("first"), count("*").alias("size")
    )
    clustered_nodes = materialise(
        nodes.join(connected_components(edges), "node", "left")
        .filter((col("size") > 1) | col("component").isNotNull())
        .select("node", "first", coalesce("component", "node").alias("component")),
        "shared-nodes",
    )
    leaders = materialise(
        clustered_nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "leaders",
    )
    node_leaders = join_skewed_lookup(
        clustered_nodes, leaders, "component", spread_by="node"
    ).select("node", "leader")
    joined = join_skewed_lookup(
        members, materialise(node_leaders, "leaders"), "node", spread_by="member"
    )
    return joined.withColumn("leader", coalesce("leader", "member"))


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], per_task: int, draw: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= per_task:
            yield _contract_edges(np.concatenate(buffer), draw)
            buffer = []
    if buffer:
        yield _contract_edges(np.concatenate(buffer), draw)


def _contract_edges(edges: np.ndarray, draw: int) -> pa.RecordBatch:
    """Map each node to its component's root: the first node in a hash order seeded by `draw` and shared by all tasks."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    order = np.argsort(
        chained(nodes.view(np.uint64) + np.uint64(draw), np.uint64(0)) * MULTIPLIER
    )
    src, dst = np.argsort(order)[endpoints].reshape(-1, 2).T
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return pa.record_batch({"node": nodes[order], "root": nodes[order[roots]]})
