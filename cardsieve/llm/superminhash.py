"""Shingle sets and SuperMinHash signatures, vectorized over batches of texts.

Based on Ertl, "SuperMinHash - a new minwise hashing algorithm for Jaccard similarity estimation", 2017. Each element
visits the slots in its own random order and generates the candidate value j + r for its j-th slot, with 0 <= r < 1.
An element that is the minimum in one slot is therefore less likely to be the minimum in another, which reduces the
variance by up to half compared with standard MinHash. Once every slot holds a value below j, later candidates
cannot change the signature, so a large set needs only one iteration per element.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

MAX_SLOTS = 256
NUM_PERMUTATIONS = 4096

_RANK_SHIFT = 54
_UNSET = np.iinfo(np.uint64).max
# The odd multipliers of the SplitMix64 finalizer.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature with ``bands * rows`` slots. Two sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_probability: float) -> "Banding":
        """Return the most selective banding within MAX_SLOTS that satisfies ``miss_probability`` at ``threshold``."""
        for rows in range(MAX_SLOTS, 0, -1):
            collision_prob = min(threshold**rows, 1 - miss_probability)
            min_bands = (
                math.log(miss_probability) / math.log1p(-collision_prob)
                if collision_prob
                else math.inf
            )
            if min_bands <= MAX_SLOTS // rows:
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{MAX_SLOTS} slots cannot find a similarity of {threshold} reliably"
        )

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit bucket key per band for each set."""
        signatures = compute_signatures(sets, self.bands * self.rows).reshape(
            len(sets), self.bands, self.rows
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = _mix_hash(keys + signatures[:, :, row])
        return keys.view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size``
    words yields one shingle, and a null or blank text yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

    # Zero-pad after each text so that shingles never cross text boundaries and short texts fill a whole shingle.
    padded = np.zeros(len(word_hashes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(word_hashes)) + shingle_size * text_indices] = word_hashes
    shingles = np.uint64(0)
    for offset in range(shingle_size):
        shingles = _mix_hash(
            shingles + padded[offset : len(padded) - shingle_size + offset]
        )

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    ends = starts + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def compute_signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Return a signature of ``slots`` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets. Each iteration is
    vectorized over all elements. An element's slot order is a rotation of one of a fixed set of permutations; its
    hash selects both the permutation and the rotation.
    """
    signatures = np.full((len(sets), slots), _UNSET)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    perm_index, rotation = (hashes % NUM_PERMUTATIONS).astype(np.int16), (
        hashes // NUM_PERMUTATIONS % slots
    ).astype(np.int16)
    active_sets, row_start = np.flatnonzero(sizes), np.repeat(
        np.arange(len(sets)) * slots, sizes
    )

    for rank, slot_by_perm in enumerate(_generate_permutations(slots)):
        hashes = _mix_hash(hashes)
        candidates = np.uint64(rank << _RANK_SHIFT) | hashes >> (64 - _RANK_SHIFT)
        np.minimum.at(
            signatures.reshape(-1),
            row_start + (slot_by_perm.take(perm_index) + rotation) % slots,
            candidates,
        )

        can_improve = signatures[active_sets].max(axis=1) >> _RANK_SHIFT > rank
        if not can_improve.any():
            break
        if not can_improve.all():
            is_active = np.repeat(can_improve, sizes[active_sets])
            hashes, perm_index, rotation, row_start = (
                state[is_active] for state in (hashes, perm_index, rotation, row_start)
            )
            active_sets = active_sets[can_improve]
    return signatures


@cache
def _generate_permutations(slots: int) -> np.ndarray:
    """Return NUM_PERMUTATIONS permutations of the slots, one per column, deterministic across processes."""
    sort_keys = _mix_hash(
        _mix_hash(np.arange(1, slots * NUM_PERMUTATIONS + 1, dtype=np.uint64))
    )
    return np.argsort(sort_keys.reshape(slots, NUM_PERMUTATIONS), axis=0).astype(
        np.int16
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31
