"""Shingle sets, bitmap signatures and pairwise comparisons within one tile of the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm.arrays import (
    gram_hashes,
    lengths_to_offsets,
    find_run_bounds,
    split_words,
)

_LENGTH_BITS = np.uint64(6)
_MIN_BITMAP_BITS = 128

# Number of bitmap words compared at once, sized to fit in the CPU cache.
_STRIP_WORDS = 2**16

# Above this many candidate pairs per set, it is worth factoring out the shingles common to a tile's sets.
_CROWDED_LINKS = 4
_SENTINEL_CODE = np.array([2**64 - 1], np.uint64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle codes of each text, with ASCII letters lower-cased.

    A text with fewer than ``shingle_words`` words is a single shingle. Each code is a hash prefixed with a few bits
    that sort long shingles first, because those tend to be rare.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes.values
    bounds = words.hashes.offsets.tolist()
    cum_lengths = lengths_to_offsets(words.ends - words.starts)
    max_length = 2 ** int(_LENGTH_BITS) - 1
    length_ranks = (
        max_length
        - np.minimum(
            cum_lengths[shingle_words:] - cum_lengths[:-shingle_words], max_length
        )
    ).astype(np.uint64)
    codes = gram_hashes(hashes, shingle_words) >> _LENGTH_BITS | length_ranks << (
        np.uint64(64) - _LENGTH_BITS
    )
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start < shingle_words:
            sets.append(gram_hashes(hashes[start:end], max(end - start, 1)))
        else:
            sorted_codes = np.sort(codes[start : end - shingle_words + 1])
            sets.append(
                sorted_codes[
                    np.concatenate(([True], sorted_codes[1:] != sorted_codes[:-1]))
                ]
            )
    return sets


def bitmap(codes: np.ndarray) -> bytes:
    """Build an XOR bitmap signature with one to two bits per shingle, where each shingle toggles one bit."""
    n_bits = max(2 ** len(codes).bit_length(), _MIN_BITMAP_BITS)
    toggle_counts = np.bincount(
        (codes & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(toggle_counts & 1).tobytes()


def candidate_pair_mask(
    sizes: np.ndarray, bitmaps: Sequence[np.ndarray], n_left: int, threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of candidate pairs between a tile's first ``n_left`` sets and all of its sets.

    The left sets are compared with the remaining sets, or with each other if there are none. Each differing signature
    bit implies a shingle in the symmetric difference, which gives an upper bound on the overlap (Sandes et al., 2020).
    """
    width = min(map(len, bitmaps))
    folded = np.array(
        [
            b if len(b) == width else np.bitwise_xor.reduce(b.reshape(-1, width))
            for b in bitmaps
        ]
    )
    bitmap_words = np.ascontiguousarray(folded.T)
    is_self_join = n_left == len(sizes)
    candidate_mask = np.zeros((n_left, len(sizes)), bool)
    block_rows = _STRIP_WORDS // bitmap_words.size + 1
    for start in range(0, n_left, block_rows):
        left = slice(start, min(start + block_rows, n_left))
        right = slice(start if is_self_join else n_left, None)
        hamming_distances = np.bitwise_count(
            bitmap_words[:, left, None] ^ bitmap_words[:, None, right]
        ).sum(axis=0, dtype=np.uint32)
        min_diff_sizes = np.maximum(
            hamming_distances, abs(sizes[left, None] - sizes[right])
        )
        candidate_mask[left, right] = _meets_jaccard_threshold(
            min_diff_sizes, sizes[left, None] + sizes[right], threshold_pct
        )
    return np.triu(candidate_mask, 1) if is_self_join else candidate_mask


def verify_candidate_pairs(
    sets: Sequence[np.ndarray], candidate_mask: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Verify candidate pairs by intersecting their sorted arrays, and return the left and right indices of matches."""
    left, right = np.divmod(np.flatnonzero(candidate_mask), len(sets))
    candidate_sets = {
        idx: sets[idx]
        for idx in np.flatnonzero(np.bincount(np.append(left, right))).tolist()
    }
    if len(left) > _CROWDED_LINKS * len(candidate_sets):
        candidate_sets = dict(
            zip(candidate_sets, _diff_from_majority(list(candidate_sets.values())))
        )
    sizes = np.array([len(codes) for codes in sets])
    lengths = np.array([len(candidate_sets.get(idx, ())) for idx in range(len(sets))])
    diff_sizes = lengths[left] + lengths[right]
    bounds = find_run_bounds(left).tolist()
    for pair_slice in map(slice, bounds, bounds[1:]):
        left_codes, right_indices = (
            candidate_sets[left[pair_slice.start]],
            right[pair_slice],
        )
        right_codes = np.concatenate(
            [candidate_sets[right_idx] for right_idx in right_indices.tolist()]
        )
        is_shared = (
            left_codes.take(left_codes.searchsorted(right_codes), mode="clip")
            == right_codes
        )
        diff_sizes[pair_slice] -= 2 * np.add.reduceat(
            is_shared, lengths_to_offsets(lengths[right_indices])[:-1], dtype=np.int64
        )
    is_match = _meets_jaccard_threshold(
        diff_sizes, sizes[left] + sizes[right], threshold_pct
    )
    return left[is_match], right[is_match]


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each node in a tile, the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots


def _diff_from_majority(sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each set's sorted symmetric difference from the majority shingles, plus a sentinel to keep it non-empty.

    Pairwise symmetric differences are preserved, and the results are short for pages that share a template.
    """
    codes, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority_codes = np.union1d(codes[2 * counts > len(sets)], _SENTINEL_CODE)
    return [
        np.setxor1d(shingle_set, majority_codes, assume_unique=True)
        for shingle_set in sets
    ]


def _meets_jaccard_threshold(
    diff_sizes: np.ndarray, size_sums: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check for Jaccard similarity of at least ``threshold_pct``, given symmetric difference and summed set sizes."""
    return (100 + threshold_pct) * diff_sizes <= (100 - threshold_pct) * size_sums
