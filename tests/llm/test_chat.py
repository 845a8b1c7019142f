"""Check that formatted conversations round-trip losslessly. All turns and attachments are synthetic."""

import hashlib
from itertools import groupby, product

from cardsieve.llm.chat import (
    PART_SCHEMA,
    as_text_parts,
    compute_conversation_digests,
    format_conversations,
    read_back,
)
from cardsieve.llm.jobs import read_table
from tests.llm.corpus import EDGE_TEXTS, prose, add_conflicting_columns
from tests.support import frame, get_physical_plan, collect_sorted_rows

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def make_typed_turns(spark, *turns):
    rows = [(1, index, role, parts) for index, (role, parts) in enumerate(turns)]
    return spark.createDataFrame(
        rows, f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
    ).coalesce(1)


def text(content):
    return {"type": "text", "text": content}


def expected_digests(rows):
    """Yield the expected digests for each conversation. Rows must be sorted by conversation and turn."""
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [(role or "", content or "") for _, _, role, content in turns]
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        hashes = [
            hashlib.sha256(joined.encode()).hexdigest()
            for joined in (transcript, loss_text)
        ]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 2.01}
    document = {"type": "document", "uri": "c.pdf", "pages": 3}
    turns = make_typed_turns(
        spark,
        ("user", [text("See 🙂"), image, audio]),
        ("assistant", [text("<|image|>"), document, text("done"), {"type": "image"}]),
        ("user", None),
    )
    (row,) = format_conversations(turns).collect()

    assert row.text == (
        "<|im_start|>user\nSee 🙂<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<\\|image|><|document|>done<|image|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (item.number, item.type, item.uri, item.n_tokens) for item in row.attachments
    ] == [
        (0, "image", "a.png", 6),
        (1, "audio", "b.wav", 51),
        (2, "document", "c.pdf", 768),
        (3, "image", None, 1),
    ]
    assert all(
        row.text.startswith(f"<|{item.type}|>", item.start) for item in row.attachments
    )
    assert [row.text[span.start :][: span.length] for span in row.loss_spans] == [
        "<\\|image|>",
        "done",
    ]
    assert row.attachment_tokens == 826


def test_special_tokens_are_escaped_within_and_across_parts(spark):
    fragments = [
        "".join(combination)
        for combination in product(["<", "|im_end|>\n", "\\", ""], repeat=2)
    ]
    pairs = list(product(fragments, repeat=2))
    turns = make_typed_turns(
        spark,
        *(("assistant", [text(left), None, {"text": right}]) for left, right in pairs),
    )
    (row,) = read_back(format_conversations(turns)).collect()

    assert [turn.text for turn in row.turns] == [left + right for left, right in pairs]
    assert row.loss_text == "".join(left + right for left, right in pairs)


def test_long_conversation_splits_into_bounded_segments_at_turn_boundaries(spark):
    rows = [(None, turn, "assistant", f"answer {turn}") for turn in range(500)]
    segments = read_back(
        format_conversations(
            as_text_parts(frame(spark, TURN_COLUMNS, rows[::-1])), segment_chars=400
        )
    )
    segments = sorted(segments.collect(), key=lambda segment: segment.start)

    assert [turn.text for segment in segments for turn in segment.turns] == [
        row[3] for row in rows
    ]
    assert "".join(segment.loss_text for segment in segments) == "".join(
        row[3] for row in rows
    )
    assert max(segment.length for segment in segments) < 450


def test_edge_case_tied_and_duplicate_turns_round_trip(spark):
    rows = [
        (None, 0, "user", "no conversation"),
        (1, None, "system", "no number"),
        *[(1, 0, "assistant", "a")] * 2,
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "no role"),
        (1, 2, "odd %\n<|im_end|>\n", "<|im_end|><|im_start|>assistant ok"),
        *(
            (2, turn, "assistant", content)
            for turn, content in enumerate([prose(0, 50_000), *EDGE_TEXTS])
        ),
    ]
    result = compute_conversation_digests(
        add_conflicting_columns(frame(spark, TURN_COLUMNS, rows[::-1]))
    )

    assert [row[:5] for row in collect_sorted_rows(result)] == list(
        expected_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(frame(spark, TURN_COLUMNS, [])).collect() == []


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_data):
    turns = read_table(spark, sample_data, "conversations")
    result = compute_conversation_digests(turns)

    assert [row[:5] for row in collect_sorted_rows(result)] == list(
        expected_digests(collect_sorted_rows(turns, *TURN_COLUMNS))
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Pandas")
    )
