"""Capped longest common prefix (LCP) array from a shard's Burrows-Wheeler transform (Beller et al., 2013)."""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 2**21 - 2


def transform(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and Burrows-Wheeler transform of ``data`` with a sentinel appended.

    Suffixes are sorted by at least their first ``depth`` bytes, which is sufficient for patterns of that length.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    text = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    size = len(text)
    index_bits = len(text).bit_length()
    ranks = text.astype(np.uint64)
    n_ranks = 257
    prefix_length = 1
    while True:
        rank_bits = n_ranks.bit_length()
        ranks_per_key = (64 - index_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= np.uint64(rank_bits)
            keys[:-shift] |= ranks[shift:]
        keys = np.sort(keys << np.uint64(index_bits) | np.arange(size, dtype=np.uint64))
        suffix_array = (keys & np.uint64(2**index_bits - 1)).view(np.int64)
        prefix_keys = keys >> np.uint64(index_bits)
        ranks[suffix_array[1:]] = np.cumsum(prefix_keys[1:] != prefix_keys[:-1])
        n_ranks = int(ranks[suffix_array[-1]]) + 1
        prefix_length = ranks_per_key * prefix_length
        if n_ranks == size or prefix_length >= depth:
            return suffix_array, text[suffix_array - 1]


def compute_capped_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length between each suffix array row and the previous row, capped at ``limit``.

    Each iteration holds the row intervals of a subset of patterns of length ``depth``. Each interval is extended
    backwards by every symbol in its slice of the BWT. If a new interval ends at an unvisited boundary, the LCP there is
    exactly ``depth``, and only those intervals are extended further. Boundaries never visited keep the value ``limit``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.int32)
    last_to_first[symbol_order] = np.arange(size)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_rows = symbol_order[:-1][is_same_symbol]
    next_rows = symbol_order[1:][is_same_symbol]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[next_rows], next_occurrence[prev_rows] = prev_rows, next_rows

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for depth in range(limit):
        widths = ends - starts
        interval_ids = np.arange(len(widths)).repeat(widths)
        rows = (ends - widths.cumsum()).take(interval_ids) + np.arange(
            len(interval_ids)
        )
        first_occurrences = rows.compress(
            prev_occurrence.take(rows) < starts.take(interval_ids)
        )
        last_occurrences = rows.compress(
            next_occurrence.take(rows) >= ends.take(interval_ids)
        )
        new_starts = np.sort(last_to_first.take(first_occurrences))
        new_ends = np.sort(last_to_first.take(last_occurrences)) + 1
        is_unvisited = lcp.take(new_ends) == limit
        starts = new_starts.compress(is_unvisited)
        ends = new_ends.compress(is_unvisited)
        if not len(starts):
            break
        lcp[ends] = depth
    return lcp[:size]
