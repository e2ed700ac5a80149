"""Vectorised tokenisation and hashing with NumPy, operating directly on Arrow buffers."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 multipliers.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Punctuation from the Latin-1, General Punctuation, CJK and full-width Unicode blocks.
_NON_ASCII_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"

# A character, plus combining marks, from a script without spaces between words. Takes at least three bytes in UTF-8.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)
_UTF8_THREE_BYTE_LEAD = 0xE0
WORD_SEPARATORS = string.whitespace + string.punctuation


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously. Sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Return a view of a string or binary column as ``dtype`` values. The column must not contain nulls."""
        _, offsets_buffer, data_buffer = (
            binary_column := column.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_column) + 1, 8 * binary_column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def split(self) -> list[np.ndarray]:
        """Return the sequences as a list of arrays."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def window_starts(self, size: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``size`` values fits within one sequence."""
        tail_lengths = np.minimum(self.lengths, size - 1)
        is_valid_start = np.ones(len(self.values), bool)
        is_valid_start[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        return is_valid_start

    def to_binary(self) -> pa.Array:
        """Convert the sequences to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """The 64-bit hash of each word and its start and end byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: str = string.whitespace) -> TokenizedTexts:
    """Split texts on the ASCII ``separators`` and hash each word."""
    data, offsets = RaggedArray.of(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(chr(b) not in separators for b in range(256))),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        RaggedArray(hash_spans(data, starts, ends), np.searchsorted(starts, offsets)),
        starts,
        ends,
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and leave only ``WORD_SEPARATORS`` between words. The texts must be valid UTF-8.

    In scripts that are written without spaces, each character becomes a word.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    if RaggedArray.of(normalised).values.max(initial=0) < _UTF8_THREE_BYTE_LEAD:
        return normalised
    return pc.replace_substring_regex(normalised, _UNSPACED_CHARACTER, r" \0 ")


def hash_normalised_words(texts: pa.Array) -> RaggedArray:
    """Hash each word, ignoring case and punctuation. The texts must be valid UTF-8."""
    return split_words(normalise_texts(texts), WORD_SEPARATORS).hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``values``."""
    lanes = sliding_uint64_windows(values.view(np.uint8))
    starts = starts * values.itemsize
    ends = ends * values.itemsize

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(lanes[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN
        )

    hashes = hash_lanes(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    if len(long_spans):
        n_extra_lanes = (ends[long_spans] - starts[long_spans] - 1) // 8
        offsets = np.repeat(starts[long_spans], n_extra_lanes) + 8 * concat_ranges(
            np.ones_like(n_extra_lanes), n_extra_lanes
        )
        hashes[long_spans] += np.add.reduceat(
            hash_lanes(offsets, np.repeat(ends[long_spans], n_extra_lanes) - offsets),
            lengths_to_offsets(n_extra_lanes)[:-1],
        )
    return hashes


def gram_hashes(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash each n-gram of ``size`` hashes spaced ``step`` positions apart."""
    n_grams = max(len(hashes) - (size - 1) * step, 0)
    grams = hashes[:n_grams].copy()
    for offset in range(step, size * step, step):
        grams *= _GOLDEN
        grams ^= grams >> np.uint64(29)
        grams += hashes[offset : offset + n_grams]
    return grams


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]
