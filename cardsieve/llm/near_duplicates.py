"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification, and union-find.

Candidate pairs are never materialized, because their number is quadratic in the size of a cluster.

1. Exact duplicates are collapsed into a single node.
2. Nodes that share an LSH bucket are assigned to tiles of bounded size, together with the hub (the minimum node
   id) of each of their buckets. Each task verifies the candidates within a tile, skipping pairs that are already
   connected. A typical cluster fits in one tile, and the tiles of a very large one are connected through its hubs.
3. A second pass compares candidates that were in different tiles and are still in different components. Nodes
   that share too few shingles with all other nodes combined are pruned first, which loses no edges. A cluster's
   remaining unmerged nodes are pooled, and each pool is compared once with each tile of the cluster.

As a result, every pair that shares a bucket is either connected or shown to be below the threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.batches import (
    build_list_array,
    map_batches,
    slice_batches,
    select_id_and_text,
)
from cardsieve.llm.frames import join_by_size, with_unique_id
from cardsieve.llm.superminhash import Banding, compute_shingle_sets
from cardsieve.llm.text import text_digest
from cardsieve.llm.union_find import DisjointSets, find_roots, assign_component_ids
from cardsieve.operators.keyed import lookup_join
from cardsieve.session import materialize

# Fixed overhead per tile member, measured in shingles. This also bounds the number of texts in a tile.
TILE_MEMBER_WEIGHT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``miss_probability`` bounds the LSH false negative rate for a pair exactly at the threshold; more similar pairs
    are missed far less often. ``tile_shingles`` only affects how the work is partitioned.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-4
    tile_shingles: int = 1 << 20

    @property
    def banding(self) -> Banding:
        return Banding.for_threshold(self.min_percent / 100, self.miss_probability)

    def is_enough(self, overlap, size, other_size):
        """Check whether the given overlap and set sizes meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it equals the row's
    id. Shingling follows ``compute_shingle_sets``: a text shorter than a shingle yields one shingle, and a null or
    blank text yields none and never matches. Each input row produces one output row, so duplicate rows get identical
    results. ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    signatures, clusters = _group_texts(documents, config)
    return (
        join_by_size(signatures, clusters, ["digest"])
        .select(
            "doc_id",
            "n_shingles",
            least("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster, preserving all columns. Blank texts are always kept."""
    _, clusters = _group_texts(documents, config)
    rows = documents.select(
        struct("*").alias("carried"), "doc_id", text_digest("text").alias("digest")
    )
    clustered = join_by_size(rows, clusters, ["digest"])
    representatives = clustered.filter("is_leader AND doc_id <=> component_id").select(
        "digest", "carried"
    )
    unique_rows = clustered.filter("is_leader IS NULL").select("digest", "carried")
    return unique_rows.unionByName(representatives.dropDuplicates(["digest"])).select(
        "carried.*"
    )


def _group_texts(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document digests and shingle counts, and cluster assignments by digest.

    Assignments only cover texts that have exact duplicates or are not the representative of their cluster.
    """
    rows = select_id_and_text(documents).withColumn("digest", text_digest("text"))
    signatures = materialize(_compute_signatures(rows, config))
    by_digest = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "buckets"
    )
    texts = with_unique_id(
        by_digest.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies")),
        "node",
    )

    members = materialize(_find_shared_buckets(texts))
    primary_tiles = materialize(
        _assign_primary_tiles(members, config).join(
            texts.drop("n_shingles", "copies"), "node"
        )
    )
    shingle_sets = materialize(
        _build_candidate_shingle_sets(rows, primary_tiles, config)
    )

    tile_nodes = primary_tiles.select(
        "tile", explode(array_append("hubs", col("node"))).alias("node")
    )
    edges = materialize(_verify_tiles(tile_nodes, shingle_sets, config))
    roots = find_roots(edges)
    unresolved = materialize(_find_unresolved_members(members, primary_tiles, roots))
    if unresolved.count():
        tile_nodes = _assign_cross_component_tiles(
            materialize(_filter_by_similarity_bound(unresolved, shingle_sets, config)),
            config,
        )
        roots = find_roots(
            edges.unionByName(
                materialize(_verify_tiles(tile_nodes, shingle_sets, config))
            )
        )

    components = assign_component_ids(
        texts.select("node", "digest", "first_id", "copies"), roots
    )
    duplicates = components.filter("copies > 1 OR leader <> node")
    return signatures, materialize(
        duplicates.selectExpr("digest", "component_id", "leader = node AS is_leader")
    )


def _compute_signatures(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = config.banding

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], config.shingle_words)
            buckets = build_list_array(
                banding.buckets(sets).ravel(), np.full(len(sets), banding.bands)
            )
            sizes = pa.array(map(len, sets), pa.int64())
            yield batch.drop_columns("text").append_column(
                "n_shingles", sizes
            ).append_column("buckets", buckets)

    return map_batches(
        rows,
        hash_batches,
        "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>",
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles`` and ``hub`` for buckets that contain more than one node."""
    members = texts.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return join_by_size(
        members, materialize(hubs.filter("size > 1").drop("size")), ["bucket"], "inner"
    )


def _assign_primary_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with its ``hubs``, its ``anchor`` (the minimum hub), and a ``tile`` within that anchor."""
    nodes = members.groupBy("node", "n_shingles").agg(
        collect_set("hub").alias("hubs"), F.min("hub").alias("anchor")
    )
    return _assign_tiles(nodes, "anchor", config).drop("n_shingles")


def _assign_tiles(
    nodes: DataFrame, group_col: str, config: SimilarityConfig
) -> DataFrame:
    """Partition the nodes of each ``group_col`` value into the fewest tiles that can hold them."""
    num_tiles = ceil(
        F.sum(col("n_shingles") + TILE_MEMBER_WEIGHT) / config.tile_shingles
    )
    with_counts = lookup_join(
        nodes, nodes.groupBy(group_col).agg(num_tiles.alias("tiles")), [group_col]
    )
    return with_counts.withColumn(
        "tile", xxhash64(group_col, pmod("node", "tiles"))
    ).drop("tiles")


def _build_candidate_shingle_sets(
    rows: DataFrame, primary_tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``buckets`` and ``shingles`` for candidates only; all sets would be larger than the corpus."""
    banding = config.banding

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], config.shingle_words)
            buckets = build_list_array(
                banding.buckets(sets).ravel(), np.full(len(sets), banding.bands)
            )
            shingles = build_list_array(
                np.concatenate(sets).view(np.int64),
                np.array([len(hashes) for hashes in sets]),
            )
            yield pa.record_batch(
                {"node": batch["node"], "buckets": buckets, "shingles": shingles}
            )

    candidates = primary_tiles.selectExpr("digest", "first_id AS doc_id", "node")
    texts = (
        join_by_size(rows, candidates, ["digest", "doc_id"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_batches(
        texts,
        shingle_batches,
        "node bigint, buckets array<bigint>, shingles array<bigint>",
    )


def _verify_tiles(
    tile_nodes: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify the candidates in each tile and return edges (``node``, ``other``) spanning the resulting components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        buckets = (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
        )
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        roots = nodes[
            _cluster_tile(buckets, shingles.flatten().to_numpy(), sizes, config)
        ]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    with_shingles = lookup_join(tile_nodes.distinct(), shingle_sets, ["node"], "inner")
    return with_shingles.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, other bigint"
    )


def _cluster_tile(
    buckets: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return the union-find root of each shingle set in a tile.

    Shingles that occur in only one set are skipped, since they cannot be part of an intersection.
    """
    _, codes, occurrences = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = occurrences[codes] > 1
    shared_sizes = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
    shared_codes = np.split(codes[is_shared], np.cumsum(shared_sizes)[:-1])

    components = DisjointSets(len(sizes))
    in_current = np.zeros(len(occurrences), bool)
    # Start with the highest fraction of shared shingles: these sets merge most of a cluster, leaving little to verify.
    order = np.argsort(-shared_sizes / sizes)
    for position, current in enumerate(order[:-1]):
        candidates = order[position + 1 :]
        candidates = candidates[
            components.roots[candidates] != components.roots[current]
        ]
        max_overlap = np.minimum(shared_sizes[current], shared_sizes[candidates])
        candidates = candidates[
            config.is_enough(max_overlap, sizes[current], sizes[candidates])
        ]
        candidates = candidates[(buckets[candidates] == buckets[current]).any(axis=1)]
        if len(candidates):
            in_current[shared_codes[current]] = True
            hits = in_current[
                np.concatenate([shared_codes[candidate] for candidate in candidates])
            ]
            in_current[shared_codes[current]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(shared_sizes[candidates]) - shared_sizes[candidates]
            )
            matches = candidates[
                config.is_enough(overlap, sizes[current], sizes[candidates])
            ]
            components.union(np.full(len(matches), current), matches)
    return components.roots


def _find_unresolved_members(
    members: DataFrame, primary_tiles: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members, with ``tile`` and ``root``, of buckets that span multiple tiles and multiple components.

    Hubs are excluded because they have already been compared with every member of their bucket.
    """
    assignments = primary_tiles.join(roots, "node", "left").selectExpr(
        "node", "anchor", "tile", "coalesce(root, node) AS root"
    )
    non_hubs = members.filter("node <> hub").drop("hub").join(assignments, "node")
    is_unresolved = expr("min(tile) <> max(tile) AND min(root) <> max(root)")
    buckets = non_hubs.groupBy("bucket").agg(
        is_unresolved.alias("is_open"), F.min("n_shingles").alias("smallest")
    )
    return lookup_join(
        non_hubs, buckets.filter("is_open").drop("is_open"), ["bucket"], "inner"
    )


def _filter_by_similarity_bound(
    unresolved: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the smallest set in the bucket contains all of the member's non-unique shingles.
    """
    shingles = shingle_sets.join(unresolved, "node", "left_semi").select(
        "node", explode("shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("sets"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("sets = 1")
        .groupBy("node")
        .agg(count("*").alias("unique"))
    )
    max_overlap = col("n_shingles") - zeroifnull("unique")
    can_match = config.is_enough(
        max_overlap, col("n_shingles"), greatest("smallest", max_overlap)
    )
    return (
        unresolved.join(unique_counts, "node", "left")
        .filter(can_match)
        .drop("smallest", "unique")
    )


def _assign_cross_component_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each member with every tile that contains a node from the same bucket but a different component.

    Tiles are reassigned first. A component that spans multiple tiles gets its own pool, and the rest are pooled
    together by anchor.
    """
    nodes = members.drop("bucket").distinct()
    components = nodes.groupBy("root").agg(expr("min(tile) <> max(tile) AS is_large"))
    pool_key = expr("xxhash64(anchor, CASE WHEN is_large THEN root END)")
    reassigned = _assign_tiles(
        lookup_join(nodes, components, ["root"]).withColumn("pool", pool_key),
        "pool",
        config,
    )
    members = materialize(
        members.drop("tile").join(reassigned.select("node", "tile"), "node")
    )

    bucket_tiles = members.groupBy(
        col("bucket").alias("their_bucket"), col("tile").alias("their_tile")
    ).agg(F.min("root").alias("least_root"), F.max("root").alias("greatest_root"))
    join_condition = expr(
        "bucket = their_bucket AND (root <> least_root OR root <> greatest_root)"
    )
    tile_pair_key = (
        "xxhash64(least(tile, their_tile), greatest(tile, their_tile)) AS tile"
    )
    return members.join(bucket_tiles, join_condition).selectExpr(tile_pair_key, "node")
