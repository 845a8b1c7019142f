"""Near-duplicate detection for embeddings using a pivot-permutation index.

Based on Tellez, Chávez and Navarro, "Succinct nearest neighbor search", 2013. A vector's signature is the ordered
list of its nearest pivots, and the vector is added to the inverted list of each one. Vectors that share enough pivots
become candidate pairs, which are verified by exact cosine similarity. Each pair is processed in only one list, that
of the first vector's nearest shared pivot, so tasks can return link counts and a spanning forest instead of pairs.

Pivots are random directions rather than sampled rows. The probability of finding a pair therefore depends only on
its angle, and a dense cluster cannot be fragmented by pivots sampled from within it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cardsieve.llm.batches import build_list_array, map_batches
from cardsieve.llm.frames import join_by_size, with_unique_id
from cardsieve.llm.union_find import DisjointSets, find_roots, assign_component_ids
from cardsieve.operators.keyed import lookup_join
from cardsieve.session import materialize

MAX_PIVOT_BYTES = 64 << 20
# Score matrices are computed in row chunks of roughly this many cells.
MAX_CHUNK_CELLS = 1 << 20

INVERTED_LIST_KEY = ("label", "dimension", "pivot")


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot-permutation index.

    Two vectors are candidates if they share at least ``min_shared`` of their ``nearest`` pivots, and are linked if
    their cosine similarity is at least ``min_cosine``. The defaults give over 95% recall at the threshold and nearly
    full recall for closer pairs. A lower threshold requires a larger ``nearest``. Inverted lists with more than
    ``block_rows`` vectors are split into blocks that are compared pairwise.
    """

    min_cosine: float = 0.93
    nearest: int = 16
    min_shared: int = 2
    block_rows: int = 2048

    def pivot_count(self, vector_count: int, dimension: int) -> int:
        """Return the number of pivots that balances indexing cost against search cost, subject to the memory limit."""
        balanced_count = math.ceil(self.nearest * math.sqrt(vector_count) / 4)
        return max(
            min(balanced_count, MAX_PIVOT_BYTES // (4 * dimension)), 4 * self.nearest
        )


DEFAULT_INDEX = PivotIndex()


def group_similar_vectors(
    embeddings_df: DataFrame, index: PivotIndex = DEFAULT_INDEX
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Vectors with the same label and
    dimension are compared by cosine similarity in double precision. ``n_links`` is the number of other rows directly
    linked, ``component_id`` is the minimum id in the component, and ``kept`` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Duplicate rows link to each other. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    is_comparable = expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    digest = when(
        is_comparable,
        struct(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2))),
    )
    hashed_df = embeddings_df.select(
        expr("bigint(vec_id)"), "label", "embedding", digest.alias("digest")
    )
    comparable_df = hashed_df.filter("digest IS NOT NULL")
    deduplicated_df = comparable_df.groupBy("digest", "label").agg(
        any_value("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes_df = with_unique_id(
        _with_pivots(deduplicated_df, embeddings_df.count(), index), "node"
    )

    links_df = materialize(_search_inverted_lists(_build_tiles(nodes_df, index), index))
    roots_df = find_roots(
        materialize(links_df.filter("node <> other").select("node", "other").distinct())
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        nodes_df.select("node", "digest", "first_id", "copies"), roots_df
    ).join(link_counts_df, "node", "left")
    groups_df = components_df.selectExpr(
        "digest", "copies - 1 + zeroifnull(links) AS n_links", "component_id"
    )
    return (
        lookup_join(
            hashed_df.select("vec_id", "digest"),
            groups_df.filter("n_links > 0"),
            ["digest"],
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "least(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def find_nearest_pivots(vectors: np.ndarray, pivot_count: int, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest pivots for each unit vector in ``vectors``, sorted by distance."""
    pivots = _generate_pivots(pivot_count, vectors.shape[1])
    results = []
    for chunk in _chunk_slices(len(vectors), pivot_count):
        distances = -(vectors[chunk].astype(np.float32) @ pivots.T)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(results)


def _with_pivots(
    vectors_df: DataFrame, vector_count: int, index: PivotIndex
) -> DataFrame:
    def assign_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            pivots = np.empty((len(batch), index.nearest), np.int32)
            for dimension in np.unique(dimensions).tolist():
                vectors = _to_unit_vectors(
                    batch["embedding"].filter(dimensions == dimension)
                )
                pivot_count = index.pivot_count(vector_count, dimension)
                pivots[dimensions == dimension] = find_nearest_pivots(
                    vectors, pivot_count, index.nearest
                )
            yield batch.append_column(
                "pivots",
                build_list_array(pivots.ravel(), np.full(len(batch), index.nearest)),
            )

    return map_batches(
        vectors_df, assign_pivots, f"{vectors_df.schema.toDDL()}, pivots array<int>"
    )


def _build_tiles(nodes_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Build the inverted lists, replicating each posting to every block pair (``low``, ``high``) containing its block.

    Blocks are ranges of the uniformly distributed node ids, so a pair's lower node is never in the higher block.
    """
    vectors_df = nodes_df.drop("digest", "first_id")
    postings_df = vectors_df.selectExpr(
        "*", "size(embedding) AS dimension", "explode(pivots) AS pivot"
    )
    block_counts_df = postings_df.groupBy(*INVERTED_LIST_KEY).agg(
        ceil(F.count("*") / index.block_rows).alias("blocks")
    )
    return (
        join_by_size(
            postings_df,
            materialize(block_counts_df.filter("blocks > 1")),
            INVERTED_LIST_KEY,
        )
        .withColumn("blocks", coalesce("blocks", lit(1)))
        .withColumn(
            "block",
            expr("least(floor((node / pow(2, 64) + 0.5) * blocks), blocks - 1)"),
        )
        .withColumn("partner", expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _search_inverted_lists(tiles_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Return each linked ``node`` per tile, with its linked row count (``links``) and union-find root (``other``)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
        nodes, copy_counts, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        pivots = tile["pivots"].chunk(0).flatten().to_numpy().reshape(len(nodes), -1)
        vectors = _to_unit_vectors(tile["embedding"].chunk(0))

        low_rows = np.flatnonzero(blocks == low)
        high_rows = np.flatnonzero(blocks == high)
        unique_pivots, pivot_codes = np.unique(pivots, return_inverse=True)
        has_pivot = np.zeros((len(unique_pivots), len(high_rows)), bool)
        has_pivot[pivot_codes[high_rows], np.arange(len(high_rows))[:, None]] = True

        components = DisjointSets(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for chunk in _chunk_slices(len(low_rows), len(high_rows)):
            rows = low_rows[chunk]
            is_shared = has_pivot[pivot_codes[rows]]
            is_nearer = np.cumsum(pivots[rows] == pivot, axis=1) == 0
            is_candidate = (
                (rows[:, None] < high_rows)
                & (is_shared.sum(axis=1, dtype=np.int16) >= index.min_shared)
                & ~(is_shared & is_nearer[:, :, None]).any(axis=1)
            )
            has_candidates = is_candidate.any(axis=1)
            rows = rows[has_candidates]
            is_candidate = is_candidate[has_candidates]
            row_idx, col_idx = np.nonzero(
                is_candidate
                & (vectors[rows] @ vectors[high_rows].T >= index.min_cosine)
            )
            src, dst = rows[row_idx], high_rows[col_idx]
            np.add.at(link_counts, src, copy_counts[dst])
            np.add.at(link_counts, dst, copy_counts[src])
            components.union(src, dst)
        return pa.table(
            {"node": nodes, "other": nodes[components.roots], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles_df.groupBy(*INVERTED_LIST_KEY, "low", "high").applyInArrow(
        search_tile, "node bigint, other bigint, links bigint"
    )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _generate_pivots(count: int, dimension: int) -> np.ndarray:
    """Generate random unit vectors. Seeding makes them identical in every process, so no broadcast is needed."""
    directions = (
        np.random.RandomState(dimension)
        .standard_normal((count, dimension))
        .astype(np.float32)
    )
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    chunk_size = max(MAX_CHUNK_CELLS // max(n_columns, 1), 1)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
