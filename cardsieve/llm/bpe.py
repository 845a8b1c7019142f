"""Byte-pair encoding (BPE) in a single traversal of a trie of distinct words, and the corresponding decoding.

A token sequence is the BPE encoding of its text if and only if no merge would cross the boundary between two
adjacent tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoding of a prefix is
therefore determined by its last token: the unique token that ends there and can follow the last token of the
preceding text. The traversal propagates these last tokens down the trie, so common prefixes are encoded once.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cardsieve.llm.batches import (
    BATCH_SLICE_SIZE,
    BatchTransform,
    map_batches,
    slice_batches,
    select_id_and_text,
)
from cardsieve.llm.tokenizing import (
    ID_LIST_TYPE,
    EncodingCache,
    TextEncoder,
    read_tokenizer,
)

WORD_CACHE_SIZE = 250_000

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Words therefore never contain a space, so a leading space can distinguish special tokens from words.
_SPECIAL_TOKEN_MARKER = " "

# Traversal state of a prefix: (last token id, start index of its longest suffix that is a prefix of some token).
State = tuple[int, int]


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full ``text`` of each row without a shuffle, returning ``doc_id`` and ``ids``.

    The ids match the output of the tokenizers library for the same file, without added tokens, truncation or
    padding. Special tokens in the text map to their ids. Null or empty text produces no ids. Duplicate rows and
    null ``doc_id`` values are preserved, other columns are ignored, and empty input produces an empty result.
    """
    return map_batches(
        select_id_and_text(documents),
        _make_batch_encoder(documents.sparkSession, tokenizer_path),
        ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode token ids, including special tokens, returning ``doc_id``, ``ids`` and ``text``.

    A tokenizer with a byte-level decoder restores the original text, replacing invalid UTF-8 with U+FFFD. A
    tokenizer without a decoder joins its tokens with spaces. Null and unknown ids are skipped, and a null
    list decodes to an empty string.
    """
    ids_df = encoded_df.selectExpr("bigint(doc_id)", "CAST(ids AS array<int>)")
    return map_batches(
        ids_df,
        _make_batch_decoder(encoded_df.sparkSession, tokenizer_path),
        DECODED_SCHEMA,
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encode_batches, decode_batches = (
        factory(documents.sparkSession, tokenizer_path)
        for factory in (_make_batch_encoder, _make_batch_decoder)
    )
    return map_batches(
        select_id_and_text(documents),
        lambda batches: decode_batches(encode_batches(batches)),
        DECODED_SCHEMA,
    )


class TrieEncoder:
    """BPE encoder for text chunks. Uses the tokenizers library only for normalization and pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if config["normalizer"] and any(
            token["normalized"] for token in config["added_tokens"]
        ):
            raise ValueError(
                "special tokens must be matched before the text is normalized"
            )
        self.merges = BpeModel(config["model"])
        # Cache by word, since chunks that differ in case or punctuation still have words in common.
        self.known_words = EncodingCache(self._encode_words, WORD_CACHE_SIZE)
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + token["content"]: token["id"]
            for token in config["added_tokens"]
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        preprocessor_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self.normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.split = preprocessor.pre_tokenizer.pre_tokenize_str

    def __call__(self, chunks: list[str]) -> pa.ListArray:
        words, offsets = [], [0]
        for chunk in chunks:
            for segment in self.special.split(chunk):
                if _SPECIAL_TOKEN_MARKER + segment in self.special_ids:
                    words.append(_SPECIAL_TOKEN_MARKER + segment)
                else:
                    words += [word for word, _ in self.split(self.normalize(segment))]
            offsets.append(len(words))
        return self.known_words(pa.array(words, pa.binary()), np.array(offsets))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        symbols_by_word = {
            word: self.merges.symbols(word)
            for word in words
            if word not in self.special_ids
        }
        trie = _Node("", 0)
        for symbols in symbols_by_word.values():
            trie.insert(symbols)
        ids_by_symbols = dict(_traverse_trie(trie, self.merges))
        encoded = [
            (
                ids_by_symbols[symbols_by_word[word]]
                if word in symbols_by_word
                else [self.special_ids[word]]
            )
            for word in words
        ]
        return pa.array(encoded, ID_LIST_TYPE)


class BpeModel:
    """A BPE model. A symbol is a single-byte token, represented by the character whose code point is its id."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        vocab = model["vocab"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [token for token in vocab if len(token) == 1]
        self.inner = {ord(byte): vocab[byte] for byte in alphabet}
        self.final = {byte: chr(vocab[byte + end_of_word_suffix]) for byte in alphabet}

        self.spelling = {
            token_id: chr(token_id)
            for token_id in [*self.inner.values(), *map(ord, self.final.values())]
        }
        self.rank = dict.fromkeys(self.spelling, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.pair_rank: dict[tuple[int, int], int] = {}
        defined_ids = set(self.spelling)
        for rank, merge in enumerate(model["merges"]):
            pair_tokens = merge.split(" ") if isinstance(merge, str) else merge
            left, right = pair = vocab[pair_tokens[0]], vocab[pair_tokens[1]]
            if not defined_ids.issuperset(pair):
                raise ValueError(
                    "the merges are not in the order in which they were learned"
                )
            defined_ids.add(token_id := vocab["".join(pair_tokens)])
            # Skip unreachable merges, whose pair never forms because earlier merges take precedence.
            if (
                left in self.spelling
                and right in self.spelling
                and self.may_follow(left, right)
            ):
                self.spelling[token_id] = self.spelling[left] + self.spelling[right]
                self.parts[token_id], self.rank[token_id], self.pair_rank[pair] = (
                    pair,
                    rank,
                    rank,
                )

        # Map every token prefix to the tokens that are suffixes of it, longest first.
        id_by_symbols = {
            symbols: token_id for token_id, symbols in self.spelling.items()
        }
        self.tokens_ending = {
            prefix: tuple(
                id_by_symbols[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in id_by_symbols
            )
            for prefix in {
                symbols[: end + 1]
                for symbols in id_by_symbols
                for end in range(len(symbols))
            }
        }

    def symbols(self, word: str) -> str:
        return word[:-1].translate(self.inner) + self.final[word[-1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens, undoing their merges in reverse order."""
        rank_limit = math.inf
        while self.pair_rank.get((left, right), math.inf) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] >= 0:
                # Merges of equal rank apply left to right, so the merge across the boundary also wins a tie.
                rank_limit = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def advance(self, word: str, prefix_states: list[State]) -> State:
        """Compute the state of the next prefix of ``word`` from the states of all shorter prefixes."""
        start = prefix_states[-1][1] if prefix_states else 0
        end = len(prefix_states) + 1
        while (candidates := self.tokens_ending.get(word[start:end])) is None:
            start += 1
        # Exactly one candidate is valid, so the last one does not need to be checked.
        for token_id in candidates[:-1]:
            token_start = end - len(self.spelling[token_id])
            if token_start == 0 or self.may_follow(
                prefix_states[token_start - 1][0], token_id
            ):
                return token_id, start
        return candidates[-1], start

    def read_back(self, prefix_states: list[State]) -> list[int]:
        """Reconstruct a word's token ids by backtracking through its prefix states."""
        ids, end = [], len(prefix_states)
        while end:
            ids.append(prefix_states[end - 1][0])
            end -= len(self.spelling[ids[-1]])
        return ids[::-1]


@dataclass(slots=True)
class _Node:
    """Trie node for the prefix ``word[:depth]``. Path compression keeps the node count independent of word length."""

    word: str
    depth: int
    children: dict[str, "_Node"] = field(default_factory=dict)

    def insert(self, word: str) -> None:
        node = self
        while node.depth < len(word):
            symbol = word[node.depth]
            if symbol not in node.children:
                node.children[symbol] = _Node(word, len(word))
                return
            child = node.children[symbol]
            prefix_len = node.depth + 1
            while (
                prefix_len < child.depth
                and prefix_len < len(word)
                and word[prefix_len] == child.word[prefix_len]
            ):
                prefix_len += 1
            if prefix_len < child.depth:
                child = node.children[symbol] = _Node(
                    child.word, prefix_len, {child.word[prefix_len]: child}
                )
            node = child
        node.word = word


def _traverse_trie(trie: _Node, bpe_model: BpeModel) -> Iterator[tuple[str, list[int]]]:
    """Yield each word with its token ids, tracking the state of every prefix on the current depth-first path."""
    prefix_states: list[State] = []
    stack = [(0, child) for child in trie.children.values()]
    while stack:
        parent_depth, node = stack.pop()
        del prefix_states[parent_depth:]
        while len(prefix_states) < node.depth:
            prefix_states.append(bpe_model.advance(node.word, prefix_states))
        if node.depth == len(node.word):
            yield node.word, bpe_model.read_back(prefix_states)
        stack += [(node.depth, child) for child in node.children.values()]


def _make_batch_encoder(spark: SparkSession, tokenizer_path: str) -> BatchTransform:
    encoder = TextEncoder(spark, tokenizer_path, method=TrieEncoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )

    return encode_batches


def _make_batch_decoder(spark: SparkSession, tokenizer_path: str) -> BatchTransform:
    config = json.loads(read_tokenizer(tokenizer_path))
    decode_table = spark.sparkContext.broadcast(_build_decode_table(config))
    separator = b"" if config["decoder"] else b" "

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", BATCH_SLICE_SIZE // 4):
            texts = pc.binary_join(
                _lookup_token_bytes(batch["ids"], decode_table.value), separator
            ).to_pylist()
            yield batch.append_column(
                "text",
                pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                ),
            )

    return decode_batches


def _build_decode_table(config: dict) -> pa.Array:
    """Build a lookup table of decoded bytes, indexed by token id."""
    text_by_id = {token_id: text for text, token_id in config["model"]["vocab"].items()}
    if not config["decoder"]:
        bytes_by_id = {token_id: text.encode() for token_id, text in text_by_id.items()}
    elif config["decoder"]["type"] == "ByteLevel":
        byte_by_code_point = dict(
            enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
        )
        bytes_by_id = {
            token_id: text.translate(byte_by_code_point).encode("latin-1")
            for token_id, text in text_by_id.items()
        }
    else:
        raise ValueError(f"decoder {config['decoder']['type']} is not supported")
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _lookup_token_bytes(ids: pa.ListArray, decode_table: pa.Array) -> pa.ListArray:
    """Look up the bytes of each token id in each list, dropping null and unknown ids."""
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(decode_table))
    )
    token_bytes = decode_table.take(pc.if_else(in_range, flat_ids, None))
    cumulative_valid_counts = _counts_to_offsets(
        token_bytes.is_valid().cast(pa.int32())
    )
    offsets = _counts_to_offsets(ids.value_lengths().fill_null(0))
    return pa.ListArray.from_arrays(
        cumulative_valid_counts.take(offsets), token_bytes.drop_null()
    )


def _counts_to_offsets(counts: pa.Array) -> pa.Array:
    return pc.cumulative_sum(pa.concat_arrays([pa.array([0], counts.type), counts]))
