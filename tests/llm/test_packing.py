"""Tests that packing preserves every token and histogram-based planning matches best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsieve.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_slots,
)
from tests.llm.corpus import EDGE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_rows


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), 12), k=300)
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 40):
        for slot_index in range(slots.end_rank - slots.first_rank):
            sequence_index, position = divmod(slot_index, slots.per_sequence)
            assert (
                loads[slots.first_sequence + sequence_index]
                == slots.first_offset + position * slots.slot_length
            )
            loads[slots.first_sequence + sequence_index] += slots.slot_length

    assert sorted(loads.values()) == best_fit_decreasing(lengths, 40)
    assert sorted(loads) == list(range(len(loads)))


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)

    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)


def test_splits_only_oversized_documents_with_remainder_first(spark, byte_tokenizer):
    rows = [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (1, 4, 5, 8)]
    pieces_df = split_into_pieces(
        documents(spark, rows), byte_tokenizer, end_id=0, capacity=4
    )

    assert collect_sorted_rows(pieces_df, "doc_id", "piece", "start", "length") == [
        (1, 0, 0, 1),
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]


def test_preserves_all_tokens_of_edge_case_duplicate_and_long_documents(
    spark, byte_tokenizer
):
    texts = [
        *EDGE_TEXTS,
        prose(0, 20_000),
        *(prose(seed, seed % 17) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected_ids = {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }

    pieces_df = split_into_pieces(
        add_conflicting_columns(documents(spark, rows)),
        byte_tokenizer,
        end_id=0,
        capacity=64,
    )
    packed_df = pack(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    sequence_lengths = defaultdict(int)
    token_counts = Counter()
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert (
            ids.tolist()
            == expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        token_counts[piece.doc_id] += piece.length

    assert token_counts == {
        doc_id: len(ids) * (2 if doc_id == 3 else 1)
        for doc_id, ids in expected_ids.items()
    }
    assert (
        max(sequence_lengths.values()) == 64
        and len(sequences) <= token_counts.total() / 64 + 2
    )


def test_layout_is_independent_of_row_order(spark, byte_tokenizer):
    rows = [(doc_id, "same length") for doc_id in range(40)]
    forward_layout, reversed_layout = (
        collect_sorted_rows(
            pack(
                split_into_pieces(
                    documents(spark, ordered_rows), byte_tokenizer, 0, 8
                ).drop("ids"),
                8,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )

    assert forward_layout == reversed_layout


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert (
        pack(
            split_into_pieces(documents(spark, []), byte_tokenizer, end_id=0)
        ).collect()
        == []
    )
