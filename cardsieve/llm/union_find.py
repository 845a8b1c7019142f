"""Union-find, both in memory within a task and distributed over an edge table of any size."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    isnull,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cardsieve.llm.batches import map_batches
from cardsieve.llm.frames import join_by_size
from cardsieve.operators.keyed import lookup_join
from cardsieve.session import materialize

LINKS_PER_TASK = 1_000_000


class DisjointSets:
    """Disjoint sets over ``range(size)``. Paths stay compressed, so ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every i."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``node`` and ``root`` for every endpoint of ``edges``. Connected nodes share a root.

    ``edges`` must be materialized, with distinct integers in ``node`` and ``other``. Edges are repartitioned
    round-robin, and each task runs union-find on at most about ``links_per_task`` of them. When a node gets
    different roots in different tasks, those roots are connected in a smaller graph that is solved recursively.
    Roots are chosen by a hash seeded with the level, so both chains and hubs shrink by a constant factor.
    """
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    hash_cols = [
        xxhash64(lit(level), endpoint).alias(f"{endpoint}_lot")
        for endpoint in ("node", "other")
    ]
    partitioned = edges.repartition(num_partitions).select("node", "other", *hash_cols)
    local_roots = map_batches(
        partitioned, _find_local_roots, "node bigint, root bigint"
    )
    if num_partitions == 1:
        return materialize(local_roots)

    # A node has at most one root per task.
    min_hash_root = min_by("root", xxhash64(lit(level), "root"))
    node_roots = materialize(
        local_roots.groupBy("node").agg(
            min_hash_root.alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = (
        node_roots.selectExpr("explode(roots) AS node", "root AS other")
        .filter("node <> other")
        .distinct()
    )
    global_roots = find_roots(materialize(root_edges), links_per_task, level + 1).toDF(
        "root", "top"
    )
    return materialize(
        join_by_size(node_roots, global_roots, ["root"]).selectExpr(
            "node", "coalesce(top, root) AS root"
        )
    )


def assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component, and ``leader``, the node with that id.

    Null ids sort last. A node that is missing from ``roots`` forms its own component.
    """
    sort_key = struct(isnull("first_id"), "first_id", "node")
    leaders = (
        roots.join(nodes.select("node", "first_id"), "node")
        .groupBy("root")
        .agg(
            F.min("first_id").alias("component_id"),
            min_by("node", sort_key).alias("leader"),
        )
    )
    return (
        nodes.join(lookup_join(roots, leaders, ["root"]).drop("root"), "node", "left")
        .withColumn("component_id", least("component_id", "first_id"))
        .withColumn("leader", coalesce("leader", "node"))
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the smallest hash in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, hashes = (
        np.concatenate([edges[f"node{suffix}"], edges[f"other{suffix}"]])
        for suffix in ("", "_lot")
    )
    _, first_indices, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    sets = DisjointSets(len(first_indices))
    sets.union(*np.split(dense_ids, 2))
    yield pa.record_batch(
        {"node": nodes[first_indices], "root": nodes[first_indices][sets.roots]}
    )
