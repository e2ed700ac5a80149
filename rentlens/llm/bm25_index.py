"""BM25 inverted index with block-max WAND search (Ding and Suel, 2011), vectorised across queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from rentlens.llm.arrays import RaggedArray, find_run_bounds

_NO_ENTRY = 2**32 - 1
_ROUNDING_MARGIN = 1 + 1e-9

# Impacts are quantised to multiples of this step, so their sums are exact in any order.
_IMPACT_STEP = 2.0**-44


class CollectionStats(NamedTuple):
    """Collection-wide statistics for an index built on a subset of the entries.

    ``in_entries`` holds the document frequency of each indexed term, in ascending term order.
    """

    n_entries: int
    n_terms: int
    in_entries: np.ndarray


class Bm25Index:
    """Inverted index over entries, each a sequence of term hashes.

    Scores are normalised by the entry's score for its own terms, so one threshold works for entries of any length. Each
    posting key packs the term id into the high 32 bits and the entry id into the low 32 bits, so a single vectorised
    binary search over the sorted keys advances any number of cursors.

    At thresholds up to ``run_score``, any ``run_terms`` consecutive terms of an entry will retrieve it. If its
    lowest-scoring window falls short, the entry's threshold is lowered proportionally by boosting its impacts during
    the search.

    Given the statistics of a larger ``collection``, each entry scores as it would in an index of the full collection.
    """

    def __init__(
        self,
        entries: RaggedArray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 32,
        run_terms: int = 1,
        run_score: float = 0.0,
        collection: CollectionStats | None = None,
    ) -> None:
        vocabulary, token_term_ids = np.unique(entries.values, return_inverse=True)
        occurrences = token_term_ids << 32 | entries.owners()
        keys, postings, term_freqs = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        term_ids = keys >> 32
        entry_ids = keys & _NO_ENTRY
        lengths = entries.lengths
        self._vocabulary = pd.Index(vocabulary)
        self._term_bounds = find_run_bounds(term_ids)

        n_entries, n_terms, doc_freqs = collection or (
            len(lengths),
            len(entries.values),
            np.diff(self._term_bounds),
        )
        idf = np.log(1 + (n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = lengths[entry_ids] * n_entries / max(n_terms, 1)
        weights = (
            idf[term_ids]
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * relative_lengths))
        )
        impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        min_scores = _min_window_scores(
            RaggedArray(postings, entries.offsets), impacts, run_terms
        )
        self._boosts = np.maximum(run_score * _ROUNDING_MARGIN / min_scores, 1)
        impacts = (
            np.round(impacts * self._boosts[entry_ids] / _IMPACT_STEP) * _IMPACT_STEP
        )

        block_bounds = find_run_bounds(
            term_ids, (np.arange(len(keys)) - self._term_bounds[term_ids]) // block_size
        )
        sentinel_key = np.iinfo(np.int64).max
        self._keys = np.append(keys, sentinel_key)
        self._impacts = np.append(impacts, 0)
        self._term_max = np.maximum.reduceat(impacts, self._term_bounds[:-1])
        self._block_max = np.append(np.maximum.reduceat(impacts, block_bounds[:-1]), 0)
        self._block_last = np.append(keys[block_bounds[1:] - 1], sentinel_key)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return (query id, entry id, score) for each entry meeting its threshold, given paired query and term ids."""
        query_ids, term_ids = np.divmod(np.unique(query_ids << 32 | term_ids), 2**32)
        cursors, hits = self._term_bounds[term_ids], []
        while len(cursors):
            order = np.argsort(query_ids << 32 | self._keys[cursors] & _NO_ENTRY)
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            next_entry_ids = self._step(
                query_ids, term_ids, self._keys[cursors] & _NO_ENTRY, threshold, hits
            )
            is_active = next_entry_ids < _NO_ENTRY
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
            cursors = np.maximum(
                cursors,
                self._keys.searchsorted(term_ids << 32 | next_entry_ids[is_active]),
            )
            in_bounds = cursors < self._term_bounds[term_ids + 1]
            query_ids = query_ids[in_bounds]
            term_ids = term_ids[in_bounds]
            cursors = cursors[in_bounds]
        return [
            (query_id, entry_id, score / self._boosts.item(entry_id))
            for query_id, entry_id, score in hits
        ]

    def _step(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        entry_ids: np.ndarray,
        threshold: float,
        hits: list,
    ) -> np.ndarray:
        """Evaluate each query's pivot, append matches to ``hits``, and return the next candidate entry per cursor.

        The pivot is the first entry at which the sum of per-term maximum impacts reaches the threshold. It is scored
        only if the sum of its block maxima does too. Otherwise the query skips to the end of the block that ends first.
        """
        bounds = find_run_bounds(query_ids)
        query_starts = bounds[:-1]
        query_lengths = np.diff(bounds)
        pruning_threshold = threshold - 1e-7
        upper_bounds = np.cumsum(self._term_max[term_ids])
        upper_bounds -= np.repeat(
            upper_bounds[query_starts] - self._term_max[term_ids[query_starts]],
            query_lengths,
        )
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= pruning_threshold, entry_ids, _NO_ENTRY),
            query_starts,
        )

        cursor_pivots = np.repeat(pivots, query_lengths)
        at_or_before_pivot = entry_ids <= cursor_pivots
        pivot_keys = term_ids << 32 | cursor_pivots
        blocks = self._block_last.searchsorted(pivot_keys)
        in_block = at_or_before_pivot & (self._block_last[blocks] >> 32 == term_ids)
        is_candidate = (
            np.add.reduceat(self._block_max[blocks] * in_block, query_starts)
            >= pruning_threshold
        )

        to_score = np.flatnonzero(in_block & np.repeat(is_candidate, query_lengths))
        postings = self._keys.searchsorted(pivot_keys[to_score])
        term_scores = np.zeros(len(term_ids))
        term_scores[to_score] = self._impacts[postings] * (
            self._keys[postings] == pivot_keys[to_score]
        )
        scores = np.add.reduceat(term_scores, query_starts)
        is_hit = is_candidate & (scores >= threshold)
        hits += zip(
            query_ids[query_starts[is_hit]].tolist(),
            pivots[is_hit].tolist(),
            scores[is_hit].tolist(),
        )

        block_ends = np.where(
            in_block, (self._block_last[blocks] & _NO_ENTRY) + 1, _NO_ENTRY
        )
        skip_targets = np.minimum.reduceat(
            np.where(at_or_before_pivot, block_ends, entry_ids), query_starts
        )
        return np.repeat(
            np.where(is_candidate, pivots + 1, skip_targets), query_lengths
        )


def _min_window_scores(
    postings: RaggedArray, impacts: np.ndarray, size: int
) -> np.ndarray:
    """Return each entry's minimum ``size``-term window score, or 1 if it is too short. Repeated terms count once."""
    order = np.argsort(postings.values, kind="stable")
    duplicates = np.flatnonzero(np.diff(postings.values[order]) == 0)
    prev_occurrence = np.full(len(order), -1)
    prev_occurrence[order[duplicates + 1]] = order[duplicates]
    starts = np.flatnonzero(postings.window_starts(size))
    term_scores = impacts[postings.values]
    scores = sum(
        term_scores[starts + offset] * (prev_occurrence[starts + offset] < starts)
        for offset in range(size)
    )
    min_scores = np.ones(len(postings.lengths))
    np.minimum.at(min_scores, postings.owners()[starts], scores)
    return min_scores
