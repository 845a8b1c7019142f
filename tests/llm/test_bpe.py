"""Check that the trie encoder and per-word tokenization match the tokenizers library on full texts."""

import hashlib
import json
import os
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm import bpe, tokenizing
from cardsieve.llm.jobs import bpe_round_trip
from tests.llm.corpus import EDGE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *"abtheÉΣß1!'́",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "'s",
    "<|endoftext|>",
]


def test_round_trip_matches_reference_on_edge_case_and_long_texts(spark, tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    rows = [*enumerate([*EDGE_TEXTS, prose(1, 50_000)]), (3, "one"), (None, "no id")]
    result = bpe.decode(
        bpe.encode(add_conflicting_columns(documents(spark, rows)), tokenizer),
        tokenizer,
    )

    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert [tuple(row) for row in result.collect()] == expected
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("method", [tokenizing.library_encoder, bpe.TrieEncoder])
def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer, method):
    reference = Tokenizer.from_file(tokenizer)
    encoder = tokenizing.TextEncoder(spark, tokenizer, method=method)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
                "".join
            ),
            min_size=1,
        )
    )
    def check(texts):
        assert encoder(pa.array(texts)).to_pylist() == [
            reference.encode(text).ids for text in texts
        ]

    check()


def test_repeated_characters_merge_left_to_right(tokenizer):
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ah", repeat=length)
    ]
    reference = Tokenizer.from_file(tokenizer)

    encoded = bpe.TrieEncoder(tokenizing.read_tokenizer(tokenizer))(words)
    assert encoded.to_pylist() == [reference.encode(word).ids for word in words]


def test_shared_prefix_is_computed_once(byte_tokenizer, monkeypatch):
    encoder = bpe.TrieEncoder(tokenizing.read_tokenizer(byte_tokenizer))
    calls = []
    advance = encoder.merges.advance
    monkeypatch.setattr(
        encoder.merges,
        "advance",
        lambda word, path: calls.append(word) or advance(word, path),
    )
    words = ["train", "training", "trainer", "tram", "train"]
    encoder(words)

    assert len(calls) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@pytest.mark.parametrize("hash_of", [len, tokenizing.xxh3_64_intdigest])
def test_cache_overflow_and_hash_collisions_do_not_change_results(
    byte_tokenizer, monkeypatch, hash_of
):
    monkeypatch.setattr(tokenizing, "xxh3_64_intdigest", hash_of)
    encode = tokenizing.library_encoder(tokenizing.read_tokenizer(byte_tokenizer))
    cache = tokenizing.EncodingCache(encode, capacity=200)

    for seed, length in enumerate([80, 80, 80, 80, 1000, 80, 80]):
        words = prose(seed, length).split()
        assert cache(pa.array(words, pa.binary()), np.arange(length + 1)) == encode(
            words
        )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, byte_tokenizer):
    partial_char_id = Tokenizer.from_file(byte_tokenizer).encode("🙂").ids[0]
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [partial_char_id])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), byte_tokenizer
    )

    assert collect_sorted_rows(decoded, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, "�"),
    ]


def test_rejects_tokenizer_that_merges_across_whitespace(byte_tokenizer, tmp_path):
    definition = json.loads(tokenizing.read_tokenizer(byte_tokenizer))
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "joining.json").write_text(json.dumps(definition))

    with pytest.raises(ValueError, match="ends a token at every blank"):
        tokenizing.read_tokenizer(tmp_path / "joining.json")


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), word_tokenizer), word_tokenizer
        ).collect()
        == []
    )


def test_job_digests_match_reference_on_sample_corpus(
    spark, sample_data, word_tokenizer
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in collect_sorted_rows(
        pq.read_table(os.path.join(sample_data, "documents.parquet")), "doc_id", "text"
    ):
        ids = reference.encode(text).ids
        expected.append(
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(reference.decode(ids, False)),
            )
        )

    assert collect_sorted_rows(bpe_round_trip(spark, sample_data)) == expected
