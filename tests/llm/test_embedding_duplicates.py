"""Check the clustering of similar vectors against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm.embedding_duplicates import (
    DEFAULT_INDEX,
    PivotIndex,
    group_similar_vectors,
    find_nearest_pivots,
)
from tests.llm.corpus import (
    label_connected_components,
    find_linked_pairs,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(2)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000, 10**10])
def test_recall_at_similarity_threshold_is_high_for_any_corpus_size(corpus_size):
    rng = np.random.default_rng(0)
    index = DEFAULT_INDEX
    vectors = l2_normalise(rng.standard_normal((200, 64)))
    left_pivots, right_pivots = (
        find_nearest_pivots(side, index.pivot_count(corpus_size, 64), index.nearest)
        for side in (vectors, rotate_to_cosine(vectors, index.min_cosine, rng))
    )

    assert (
        np.mean(
            [
                len(set(a) & set(b)) >= index.min_shared
                for a, b in zip(left_pivots, right_pivots)
            ]
        )
        > 0.95
    )


def test_dense_cluster_edges_are_counted_once_across_inverted_lists_and_blocks(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((60, 32)))
    cluster = rotate_to_cosine(
        np.tile(base_vectors[0], (120, 1)), rng.uniform(0.94, 0.995, (120, 1)), rng
    )
    near = rotate_to_cosine(base_vectors[:20], 0.9301, rng)
    far = rotate_to_cosine(base_vectors[20:40], 0.9299, rng)
    vectors = np.concatenate([base_vectors, near, far, cluster, cluster[:10]])
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]

    similar_pairs = find_linked_pairs(
        dict(enumerate(vectors)), lambda a, b: a @ b >= 0.93
    )
    edges = [(src, dst) for src, dst in similar_pairs if src % 2 == dst % 2]
    degrees = Counter(node for edge in edges for node in edge)
    roots = label_connected_components(range(len(rows)), edges)
    expected = [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(len(rows))
    ]

    assert (
        collect_sorted_rows(
            group_similar_vectors(embeddings(spark, rows), PivotIndex(block_rows=25))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
        (None, [3e-300, 4e-300], 0),
        (3, [3.0, 4.0], 1),
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0, 0.0], 0),
        (7, [-3.0, -4.0], 0),
        *((8 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)),
    ]

    assert collect_sorted_rows(
        group_similar_vectors(add_conflicting_columns(embeddings(spark, rows)))
    ) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 20)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(embeddings(spark, [])).collect() == []
