"""Per-task histogram computation and residual updates on blocks of binned training rows.

A ``reach`` encodes up to 64 disjoint nodes as one bitmask per feature and bin. Bit n is set if the bin satisfies all
ancestor splits of the nth node, so a row belongs to that node if the bit is set for all of its bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Reach = Sequence[np.ndarray]
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]

# Number of leading features whose bins are run-length encoded, which works because the rows are sorted.
_RUN_FEATURES = 2


class Leaves(NamedTuple):
    """The bitmasks (``reach``) and predicted ``values`` of a tree's leaves."""

    reach: Reach
    values: np.ndarray


class ResidualBlock(NamedTuple):
    """A block of binned rows with their ``weights`` and weighted residuals (``totals``).

    Leading features are run-length encoded as ``run_bins`` and ``lengths``; the rest are stored in ``row_bins``, one
    array per feature. The block is kept compact because every job copies it to a Python worker, which takes longer
    than aggregating it.
    """

    run_bins: Sequence[np.ndarray]
    lengths: np.ndarray
    row_bins: Sequence[np.ndarray]
    weights: np.ndarray
    totals: np.ndarray

    def sums(self, reach: Reach, pending: Sequence[Leaves] = ()) -> Sums:
        """Return a sparse node-by-bin histogram as (indices, weights, totals), after applying ``pending`` trees."""
        masks = self._masks(reach)
        row_idx = np.flatnonzero(masks != 0)
        block = self._rows(row_idx).after(pending)
        nodes = np.bitwise_count(masks[row_idx] - 1).astype(np.intp)
        n_nodes = nodes.max(initial=0) + 1
        stats = (block.weights.astype(float), block.totals)
        hists = []
        all_bins = [
            *(bins.repeat(block.lengths) for bins in block.run_bins),
            *block.row_bins,
        ]
        for bins, n_bins in zip(all_bins, map(len, reach)):
            flat_idx = nodes * n_bins + bins
            hists.append(
                [
                    np.bincount(flat_idx, stat, n_nodes * n_bins).reshape(
                        n_nodes, n_bins
                    )
                    for stat in stats
                ]
            )
        weights, totals = (np.hstack(parts).ravel() for parts in zip(*hists))
        nonzero_idx = np.flatnonzero(weights != 0)
        return (
            _downcast_counts(nonzero_idx),
            _downcast_counts(weights[nonzero_idx]),
            totals[nonzero_idx],
        )

    def after(self, trees: Sequence[Leaves]) -> ResidualBlock:
        """Return a block with the predictions of ``trees`` subtracted from the residuals."""
        totals = self.totals
        for reach, values in trees:
            totals = totals - self.weights * values.take(
                np.bitwise_count(self._masks(reach) - 1)
            )
        return self._replace(totals=totals)

    def _masks(self, reach: Reach) -> np.ndarray:
        masks = np.bitwise_and.reduce(
            [lookup.take(bins) for lookup, bins in zip(reach, self.run_bins)]
        ).repeat(self.lengths)
        for lookup, bins in zip(reach[len(self.run_bins) :], self.row_bins):
            masks &= lookup.take(bins)
        return masks

    def _rows(self, indices: np.ndarray) -> ResidualBlock:
        if len(indices) == len(self.weights):
            return self
        lengths = np.diff(
            indices.searchsorted(self.lengths.cumsum(dtype=np.intp)), prepend=0
        )
        *row_bins, weights, totals = (
            arr.take(indices) for arr in (*self.row_bins, self.weights, self.totals)
        )
        return ResidualBlock(self.run_bins, lengths, row_bins, weights, totals)


def build_residual_block(rows: np.ndarray, offsets: np.ndarray) -> ResidualBlock:
    """Build a block from a matrix of bin index columns (starting at ``offsets``), followed by weight and total."""
    bins = [
        _downcast_counts(column - offset)
        for column, offset in zip(rows[:, :-2].T, offsets)
    ]
    run_starts = np.flatnonzero(np.diff(bins[:_RUN_FEATURES], prepend=-1).any(axis=0))
    run_bins = [arr[run_starts] for arr in bins[:_RUN_FEATURES]]
    lengths = _downcast_counts(np.diff(run_starts, append=len(rows)))
    return ResidualBlock(
        run_bins,
        lengths,
        bins[_RUN_FEATURES:],
        _downcast_counts(rows[:, -2]),
        rows[:, -1].copy(),
    )


def sum_block(
    pending: Sequence[Leaves], block: ResidualBlock, reaches: Sequence[Reach]
) -> list[Sums]:
    """Compute a block's histogram for each reach. ``pending`` holds trees not yet subtracted from its residuals."""
    return (
        [block.sums(reaches[0], pending)]
        if len(reaches) == 1
        else list(map(block.after(pending).sums, reaches))
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))), order="C")
