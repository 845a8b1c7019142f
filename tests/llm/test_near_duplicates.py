"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm.jobs import near_duplicate_documents, read_table
from cardsieve.llm.near_duplicates import (
    TILE_MEMBER_WEIGHT,
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cardsieve.llm.superminhash import Banding, compute_shingle_sets, compute_signatures
from cardsieve.llm.union_find import find_roots
from tests.llm.corpus import (
    EDGE_TEXTS,
    documents,
    replace_words,
    label_connected_components,
    find_linked_pairs,
    prose,
    extract_shingles,
    add_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def brute_force_clusters(rows, min_percent):
    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in rows}

    def is_similar(left, right):
        shared = len(left & right)
        return shared > 0 and 100 * shared >= min_percent * (
            len(left) + len(right) - shared
        )

    cluster_ids = label_connected_components(
        shingle_sets, find_linked_pairs(shingle_sets, is_similar)
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def make_overlapping_sets(num_pairs, shared, own):
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, shared + 2 * own), np.uint64
    )
    return list(elements[:, : shared + own]), list(elements[:, own:])


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_TEXTS,
        "a b c d",
        "a b c d e",
        "A b C d E f",
        "x " * 40,
        prose(0, 50_000),
    ]

    assert [len(shingles) for shingles in compute_shingle_sets(pa.array(texts), 5)] == [
        len(extract_shingles(text)) for text in texts
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_overlapping_sets(2000, shared=20, own=10)
    estimates = (compute_signatures(left, 128) == compute_signatures(right, 128)).mean(
        axis=1
    )

    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)


def test_early_termination_does_not_change_signature():
    (elements,), _ = make_overlapping_sets(1, shared=300, own=0)

    assert (
        compute_signatures([elements], 64)[0]
        == compute_signatures(list(elements[:, None]), 64).min(axis=0)
    ).all()


@pytest.mark.parametrize("shared, own", [(8, 1), (400, 50)])
def test_lsh_banding_finds_pairs_at_exact_threshold(shared, own):
    left, right = make_overlapping_sets(1000, shared, own)
    banding = Banding.for_threshold(0.8, 1e-4)

    assert (banding.buckets(left) == banding.buckets(right)).any(axis=1).all()


def test_union_find_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, node) for node in range(1001, 1150)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)]
    roots = dict(
        find_roots(
            frame(spark, {"node": "bigint", "other": "bigint"}, edges),
            links_per_task=60,
        ).collect()
    )
    component_ids = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    assert roots.keys() == component_ids.keys()
    assert (
        len({(roots[node], component_ids[node]) for node in roots})
        == len(set(roots.values()))
        == len(set(component_ids.values()))
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_TEXTS,
        *EDGE_TEXTS,
        "ONE\n",
        "é",
        "É",
        long_text,
        replace_words(long_text, 1, 100),
    ]
    # The first text has 100 shingles; the second shares 85 of them and the third a different subset of 84.
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    rows = [*enumerate(texts), (3, "one")]
    input_df = add_conflicting_columns(
        documents(spark, [*rows, (None, "one"), (None, "alone")])
    )
    cluster_rows = collect_sorted_rows(
        group_near_duplicates(input_df, SimilarityConfig(min_percent=85))
    )

    assert cluster_rows == [
        (None, 1, None, True),
        (None, 1, 3, False),
        *brute_force_clusters(rows, 85),
    ]
    assert [is_kept for *_, is_kept in cluster_rows[-3:]] == [True, False, True]


def test_clusters_larger_than_a_tile_match_brute_force(spark):
    base_text = prose(1, 200)
    shared_passage = prose(2, 100)
    edit_chain = [prose(3, 120)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], step, 2))
    texts = [
        *(replace_words(base_text, seed, 1 + seed % 4) for seed in range(80)),
        *(f"{shared_passage} {prose(100 + seed, 5 + seed)}" for seed in range(40)),
        *edit_chain,
    ]
    rows = list(enumerate(texts))
    cluster_rows = collect_sorted_rows(
        group_near_duplicates(
            documents(spark, rows),
            SimilarityConfig(tile_shingles=6 * TILE_MEMBER_WEIGHT),
        )
    )

    assert cluster_rows == brute_force_clusters(rows, 80)
    assert 3 < sum(is_kept for *_, is_kept in cluster_rows) < 60


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
        (5, "other"),
    ]
    input_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)

    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "digest") == sorted(
        [
            (5, text, "extra"),
            (5, "other", "extra"),
            (8, None, "extra"),
            (9, None, "extra"),
        ]
    )


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, sample_data):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )

    assert collect_sorted_rows(
        near_duplicate_documents(spark, sample_data)
    ) == brute_force_clusters(rows, 85)
