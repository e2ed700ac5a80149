"""Hashes of words at edit distance one, and blocked Bloom filters to probe them against.

A word's hash is the sum of its (position, character) hashes, so the hash of any edit can be derived in constant time
without building the edited string.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm.arrays import RaggedArray, mix, lengths_to_offsets, concat_ranges

# Words of at least this length share one filter. Each shorter length has its own.
LAST_SHARD = 64

BLOCK_BITS = 64
_BITS_PER_WORD = 6
_CODE_POINTS = 0x110000


class Edits(NamedTuple):
    """Edits as parallel arrays: source word index, character position, and the edited word's length and hash."""

    words: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


class EncodedWords:
    """A batch of non-empty words encoded as Unicode code points."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        codes = np.frombuffer(
            RaggedArray.of(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self._letters = RaggedArray(codes, lengths_to_offsets(self.lengths))
        self._owners, self._places = self._letters.owners(), concat_ranges(
            np.zeros_like(self.lengths), self.lengths
        )
        self._terms = _terms(self._places, codes)
        self.hashes = np.add.reduceat(self._terms, self._letters.offsets[:-1])

    def edits(self, alphabet: Sequence[int]) -> Iterator[Edits]:
        """Yield all single-character deletions and all substitutions with a higher code point.

        Insertions and the remaining substitutions are the inverses of these edits, so each word pair is generated once.
        """
        (codes, offsets), word_indexes, positions = (
            self._letters,
            self._owners,
            self._places,
        )
        lengths = self.lengths[word_indexes]
        base_hashes = self.hashes[word_indexes] - self._terms
        shift_prefix_sums = np.cumsum(_terms(positions - 1, codes) - self._terms)
        deletion_hashes = (
            base_hashes
            + shift_prefix_sums[offsets[word_indexes + 1] - 1]
            - shift_prefix_sums
        )
        idx = np.flatnonzero((positions == 0) | (codes != np.roll(codes, 1)))
        yield Edits(
            word_indexes[idx], positions[idx], lengths[idx] - 1, deletion_hashes[idx]
        )
        for code in alphabet:
            idx = np.flatnonzero(codes < code)
            yield Edits(
                word_indexes[idx],
                positions[idx],
                lengths[idx],
                base_hashes[idx] + _terms(positions[idx], code),
            )


@dataclass(frozen=True)
class BloomFilterLayout:
    """One Bloom filter per word length, stored contiguously. Filter n spans blocks ``bounds[n]`` to ``bounds[n + 1]``.

    All bits for a word are in one 64-bit block, so a probe costs one memory access (Putze et al., 2007).
    """

    bounds: np.ndarray

    @classmethod
    def for_counts(
        cls, word_counts: Mapping[int, int], bits_per_word: int
    ) -> BloomFilterLayout:
        """Build a layout from per-shard word counts. Empty shards get no blocks."""
        counts = np.array(
            [word_counts.get(shard, 0) for shard in range(LAST_SHARD + 1)], np.int64
        )
        return cls(lengths_to_offsets(-(-counts * bits_per_word // BLOCK_BITS)))

    @property
    def n_blocks(self) -> int:
        """Total number of blocks across all filters."""
        return int(self.bounds[-1])

    def shard_of(self, block: int) -> int:
        """Return the shard that contains ``block``."""
        return int(self.bounds.searchsorted(block, "right")) - 1

    def blocks(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's block index, or -1 if there is no filter for its length."""
        shards = np.minimum(lengths, LAST_SHARD)
        sizes = np.diff(self.bounds)[shards]
        block_offsets = (hashes % np.maximum(sizes, 1).view(np.uint64)).view(np.int64)
        return np.where(sizes > 0, self.bounds[shards] + block_offsets, -1)


@dataclass(frozen=True)
class BloomFilterShard:
    """A contiguous range of the layout's blocks, starting at block ``first``."""

    layout: BloomFilterLayout
    first: int
    bits: np.ndarray

    def positives(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of words that map to this block range and may be in the vocabulary."""
        blocks = self.layout.blocks(lengths, hashes) - self.first
        in_range = np.flatnonzero((blocks >= 0) & (blocks < len(self.bits)))
        masks = bloom_bit_masks(hashes[in_range])
        return in_range[self.bits[blocks[in_range]] & masks == masks]


def bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the bit mask that each word sets in its block."""
    hash_bits = mix(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_WORD):
        masks |= np.uint64(1) << (hash_bits & np.uint64(BLOCK_BITS - 1))
        hash_bits >>= np.uint64(6)
    return masks


def _terms(positions: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    return mix(mix(((positions + 2) * _CODE_POINTS + codes).view(np.uint64)))
