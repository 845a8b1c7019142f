"""Cached tokenization that avoids re-encoding repeated words.

The supported tokenizers never merge a word with the whitespace that follows it. Texts are therefore split before
such whitespace, only chunks missing from the worker's cache are encoded, and Arrow gathers the token ids. The
result is identical to encoding each text in full.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from cardsieve.llm.batches import (
    build_binary_array,
    get_offsets_and_data,
    build_list_array,
    to_little_endian_bytes,
)

MAX_TOKENIZER_BYTES = 64 << 20
# Each worker caches up to this many chunks, using about 130 MB.
MAX_CACHE_ENTRIES = 3_000_000
CHUNKS_PER_CALL = 256
ID_LIST_TYPE = pa.list_(pa.int32())

# The split pattern of word-level BPE tokenizers, and the normalizers that apply to each word independently.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

ChunkEncoder = Callable[[list[str]], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON, validating that it is small enough to broadcast and safe to apply word by word."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    definition = Path(path).read_text(encoding="utf-8")
    if not _can_split_at_whitespace(json.loads(definition)):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that ends a token at every blank"
        )
    return definition


def library_encoder(definition: str) -> ChunkEncoder:
    """Build a chunk encoder using the tokenizers library, without truncation, padding or added special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> pa.ListArray:
        ids = []
        for batch in batched(chunks, CHUNKS_PER_CALL):
            ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, ID_LIST_TYPE)

    return encode


class TextEncoder:
    """Encodes an Arrow array of texts as lists of token ids on executors. Null texts are treated as empty.

    ``end_id``, if given, is appended to every text. ``method`` builds the chunk encoder from the tokenizer's JSON,
    once per worker.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int | None = None,
        method: Callable[[str], ChunkEncoder] = library_encoder,
    ):
        definition = read_tokenizer(tokenizer_path)
        self.definition = spark.sparkContext.broadcast(definition)
        self.id_bytes = 2 if _max_token_id(json.loads(definition)) < 1 << 16 else 4
        self.end_id = end_id
        self.method = method

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids = _get_worker_cache(self.method, self.definition.value, self.id_bytes)(
            *_split_at_whitespace(texts)
        )
        if self.end_id is None:
            return ids
        offsets = ids.offsets.to_numpy()
        return build_list_array(
            np.insert(ids.values.to_numpy(), offsets[1:], self.end_id),
            np.diff(offsets) + 1,
        )


class EncodingCache:
    """Caches the results of ``encode`` for up to ``capacity`` strings, and resets when full.

    Strings and ids are packed into fixed-size buffers, using a fifth of the memory of a dict of Python objects.
    Every hash lookup is verified against the stored string, so a collision only causes a cache miss.
    """

    def __init__(self, encode: ChunkEncoder, capacity: int, id_bytes: int = 4):
        self.encode = encode
        self.id_bytes = id_bytes
        self.strings = _PackedByteList(capacity)
        self.ids = _PackedByteList(capacity)
        # Maps hash slots to entry indices. Unused slots point to entry 0, the empty string with no ids.
        self.place_of_slot = np.zeros(3 * capacity, np.int32)

    def __call__(self, strings: pa.BinaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids for each range of UTF-8 ``strings`` between consecutive ``offsets``."""
        dict_array = strings.dictionary_encode()
        byte_offsets, data = get_offsets_and_data(
            self._packed_ids(dict_array.dictionary).take(dict_array.indices)
        )
        return build_list_array(
            data.view(f"<u{self.id_bytes}").astype(np.int32),
            np.diff(byte_offsets[offsets]) // self.id_bytes,
        )

    def _packed_ids(self, strings: pa.BinaryArray) -> pa.BinaryArray:
        keys = strings.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)) % len(
            self.place_of_slot
        )
        entry_indices = self.place_of_slot[slots]
        is_miss = pc.not_equal(self.strings.take(entry_indices), strings).to_numpy(
            zero_copy_only=False
        )
        new_ids = to_little_endian_bytes(
            self.encode([key.decode() for key in keys[is_miss]]), self.id_bytes
        )
        ids = pc.replace_with_mask(self.ids.take(entry_indices), is_miss, new_ids)
        self._remember(strings.filter(is_miss), new_ids, slots[is_miss])
        return ids

    def _remember(
        self, strings: pa.BinaryArray, ids: pa.BinaryArray, slots: np.ndarray
    ) -> None:
        if self.strings.has_room(strings) and self.ids.has_room(ids):
            self.place_of_slot[slots] = self.strings.count + np.arange(len(slots))
            self.strings.extend(strings)
            self.ids.extend(ids)
        else:
            self.place_of_slot[:] = 0
            self.strings.count = self.ids.count = 1


class _PackedByteList:
    """A list of short byte strings backed by fixed-size buffers. Entry 0 is the empty string."""

    BYTES_PER_ENTRY = 16

    def __init__(self, capacity: int):
        self.bounds = np.zeros(capacity + 2, np.int32)
        self.data = np.empty(capacity * self.BYTES_PER_ENTRY, np.uint8)
        self.count = 1

    def take(self, places: np.ndarray) -> pa.BinaryArray:
        return build_binary_array(self.bounds[: self.count + 1], self.data).take(places)

    def has_room(self, values: pa.BinaryArray) -> bool:
        free_bytes = len(self.data) - self.bounds[self.count]
        return (
            self.count + len(values) < len(self.bounds)
            and values.total_values_length <= free_bytes
        )

    def extend(self, values: pa.BinaryArray) -> None:
        (offsets, data), used_bytes = (
            get_offsets_and_data(values),
            self.bounds[self.count],
        )
        self.bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.data[used_bytes : used_bytes + len(data)] = data
        self.count += len(values)


@lru_cache(maxsize=1)
def _get_worker_cache(
    method: Callable[[str], ChunkEncoder], definition: str, id_bytes: int
) -> EncodingCache:
    # Spark runs one worker per core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return EncodingCache(method(definition), MAX_CACHE_ENTRIES, id_bytes)


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks in order, and offsets giving each text's first chunk followed by the total chunk count."""
    offsets, data = get_offsets_and_data(texts.fill_null(""))
    candidates = (
        np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (data[:-1] > ord(" "))
        )
        + 1
    )
    # Never split inside a whitespace run. Non-ASCII whitespace starts with UTF-8 byte C2, E1, E2 or E3.
    two_back = data.take(candidates - 2, mode="clip")
    three_back = data.take(candidates - 3, mode="clip")
    may_extend_run = (two_back == 0xC2) | ((three_back >= 0xE1) & (three_back <= 0xE3))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~may_extend_run]] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(chunk_offsets, data), np.searchsorted(
        chunk_offsets, offsets
    )


def _max_token_id(config: dict) -> int:
    return max(
        *config["model"]["vocab"].values(),
        *(token["id"] for token in config["added_tokens"]),
    )


def _can_split_at_whitespace(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as byte_level]:
            splits_words = byte_level.get("use_regex", True)
        case [
            {"type": "Split", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = (
                split["pattern"] == {"Regex": WORD_SPLIT_PATTERN}
                and split["behavior"] == "Removed"
            )
        case _:
            splits_words = False
    added_tokens_supported = all(
        token["content"].split() == [token["content"]]
        and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )
    normalizers_supported = all(
        step in WORD_LEVEL_NORMALIZERS
        for step in get_steps("normalizer", "normalizers")
    )
    return splits_words and added_tokens_supported and normalizers_supported
