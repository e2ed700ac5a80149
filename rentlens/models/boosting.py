"""Histogram-based gradient boosting with squared-error loss.

The binned rows and their residuals stay cached on the executors. Each tree level runs one shuffle-free Spark job that
builds the histogram of the smaller child of every split; the sibling's is derived by subtraction. Only the histograms
are collected to the driver. It sorts categories by mean residual, since the optimal binary split is a prefix of that
order (Fisher, 1958).

The root's job also speculatively builds the histogram of its predicted smaller child. If the root's exact histogram
confirms the prediction, the next level needs no job; otherwise the result is discarded. Speculation therefore never
changes a tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import methodcaller
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from rentlens.models.bins import Bins, bin_offsets
from rentlens.models.repeated_job import RepeatedJob
from rentlens.models.residual_blocks import ResidualBlock, Leaves, Reach, sum_block

# A smaller reduction in squared error is just floating-point noise.
MIN_GAIN = 1e-6

# Relative tolerance for treating two gains as tied.
_TIE = 1e-9

# Caching new residuals costs more than subtracting a few trees' predictions from the cached ones in every job.
_CACHE_INTERVAL = 4
_CHECKPOINT_INTERVAL = 20


class Split(NamedTuple):
    """A split on ``feature`` that reduces the squared error by ``gain``.

    ``light`` holds the observed bins routed to the smaller child. ``between`` holds the bins on either side of the
    split point, and ``light_is_low`` is true if the first of them goes to the smaller child.
    """

    feature: int
    gain: float
    light: np.ndarray
    light_is_low: bool
    between: tuple[int, int]


class Node(NamedTuple):
    """A tree node with its row count, residual sum (``total``) and split, which is None for a leaf."""

    n_rows: float
    total: float
    split: Split | None = None


class RegressionTree(NamedTuple):
    """A tree with nodes keyed by id: the root is 1, and node n has larger child 2n and smaller child 2n + 1.

    A leaf adds ``step`` times its mean residual to a prediction.
    """

    nodes: dict[int, Node]
    step: float

    def value(self, node_id: int) -> float:
        """Return the tree's prediction at the given node."""
        return self.step * self.nodes[node_id].total / self.nodes[node_id].n_rows


def boost(
    blocks: RDD[ResidualBlock],
    features: Sequence[Bins],
    max_depth: int,
    rounds: int,
    learning_rate: float,
    min_leaf_rows: float,
) -> Iterator[RegressionTree]:
    """Yield one tree per boosting round, up to six levels deep.

    As in MLlib, the first tree fits the label with weight 1. Later trees fit twice the residual (the negative
    gradient), scaled by the learning rate.
    """
    if rounds < 1 or not 0 < learning_rate <= 1:
        raise ValueError(
            "boosting needs at least one round and a learning rate above 0 and up to 1"
        )
    cached_rdds = []
    pending_trees = []
    speculative_mask = None
    try:
        for round_no in range(rounds):
            if round_no % _CHECKPOINT_INTERVAL % _CACHE_INTERVAL == 0:
                blocks, pending_trees = (
                    blocks.map(methodcaller("after", pending_trees)),
                    [],
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if should_checkpoint := round_no % _CHECKPOINT_INTERVAL == 0:
                blocks.checkpoint()
            builder = _TreeBuilder(features, max(min_leaf_rows, 1))
            builder.grow(
                RepeatedJob(
                    blocks, partial(sum_block, pending_trees), should_checkpoint
                ),
                max_depth,
                speculative_mask,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            yield (
                tree := RegressionTree(
                    builder.nodes, 2 * learning_rate if round_no else 1.0
                )
            )
            pending_trees.append(builder.leaves(tree))
            speculative_mask = builder.likely_next_child(tree)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


class _TreeBuilder:
    """Builds the ``nodes`` of one tree, tracking for each a mask (``_boxes``) of the bins its ancestors' splits allow."""

    def __init__(self, features: Sequence[Bins], min_leaf_rows: float) -> None:
        self._features = features
        self._min_leaf_rows = min_leaf_rows
        self._starts = bin_offsets(features)
        self.nodes: dict[int, Node] = {}
        self._boxes = {1: np.ones(self._starts[-1], bool)}
        self._sums: dict[int, np.ndarray] = {}

    def grow(
        self,
        histogram_job: RepeatedJob,
        max_depth: int,
        speculative_mask: np.ndarray | None,
    ) -> None:
        """Grow the tree level by level. ``speculative_mask`` is the predicted bin mask of the root's smaller child."""
        histograms, level = self._sums, [1]
        (histograms[1],), *prefetched = self._sum_up(
            histogram_job,
            [self._boxes[1]],
            *([] if speculative_mask is None else [[speculative_mask]]),
        )
        self.nodes[1] = Node(*histograms[1][:, : self._starts[1]].sum(axis=1).tolist())
        while (parents := self._split(level)) and parents[0] < 2 ** (max_depth - 1):
            bin_masks = [self._boxes[2 * node_id + 1] for node_id in parents]
            is_prefetched = parents == [1] and np.array_equal(
                bin_masks[0], speculative_mask
            )
            (smaller_hists,) = (
                prefetched if is_prefetched else self._sum_up(histogram_job, bin_masks)
            )
            for node_id, smaller_hist in zip(parents, smaller_hists):
                histograms[2 * node_id], histograms[2 * node_id + 1] = (
                    histograms[node_id] - smaller_hist,
                    smaller_hist,
                )
            level = [2 * node_id + branch for node_id in parents for branch in (0, 1)]

    def leaves(self, tree: RegressionTree) -> Leaves:
        """Convert the fitted tree to the leaf bitmasks and values used to update residual blocks."""
        leaf_ids = [node_id for node_id, node in self.nodes.items() if not node.split]
        return Leaves(
            self._reach([self._boxes[node_id] for node_id in leaf_ids]),
            np.array([*map(tree.value, leaf_ids)]),
        )

    def likely_next_child(self, tree: RegressionTree) -> np.ndarray | None:
        """Predict the bin mask of the next root's smaller child.

        Assumes that rows in the deepest leaves are distributed like their parents'. Returns None for categorical
        splits, which are predicted correctly too rarely to justify the extra histogram.
        """
        root_hist = self._sums[1].copy()
        offsets = self._starts[:-1]
        widths = np.diff(self._starts)
        for node_id, node in self.nodes.items():
            if not node.split:
                counts = (
                    self._sums[node_id if node_id in self._sums else node_id // 2][0]
                    * self._boxes[node_id]
                )
                root_hist[1] -= counts * (
                    tree.step * node.total / np.add.reduceat(counts, offsets)
                ).repeat(widths)
        (best,) = self._best_splits([root_hist])
        return (
            self._child_boxes(1, best[0])[1]
            if best and not self._features[best[0].feature].is_code
            else None
        )

    def _split(self, level: Sequence[int]) -> list[int]:
        """Split the nodes with sufficient gain and return their ids."""
        for node_id, best in zip(
            level, self._best_splits([self._sums[node_id] for node_id in level])
        ):
            if best:
                split, self.nodes[2 * node_id], self.nodes[2 * node_id + 1] = best
                self.nodes[node_id] = self.nodes[node_id]._replace(split=split)
                self._boxes[2 * node_id], self._boxes[2 * node_id + 1] = (
                    self._child_boxes(node_id, split)
                )
        return [node_id for node_id in level if self.nodes[node_id].split]

    def _best_splits(
        self, histograms: Sequence[np.ndarray]
    ) -> list[tuple[Split, Node, Node] | None]:
        """Return each node's best split with its larger and smaller child, or None if no split qualifies.

        Ties go to the first feature, then to the shortest prefix.
        """
        stacked = np.stack(histograms, axis=1)
        candidates_by_feature = []
        best_features = np.full(len(histograms), -1)
        gain_thresholds = np.full(len(histograms), MIN_GAIN)
        for feature, (start, end) in enumerate(pairwise(self._starts)):
            candidates = _SplitCandidates(
                *stacked[:, :, start:end],
                self._features[feature].is_code,
                self._min_leaf_rows,
            )
            is_better = candidates.best_gains > gain_thresholds
            best_features[is_better], gain_thresholds[is_better] = (
                feature,
                candidates.best_gains[is_better] * (1 + _TIE),
            )
            candidates_by_feature.append(candidates)
        selected = enumerate(best_features.tolist())
        return [
            (
                candidates_by_feature[feature].split(node_idx, feature)
                if feature >= 0
                else None
            )
            for node_idx, feature in selected
        ]

    def _child_boxes(self, node_id: int, split: Split) -> tuple[np.ndarray, np.ndarray]:
        larger_mask = self._boxes[node_id].copy()
        smaller_mask = self._boxes[node_id].copy()
        feature_slice = slice(*self._starts[split.feature : split.feature + 2])
        larger_mask[feature_slice][split.light] = False
        smaller_mask[feature_slice] &= ~larger_mask[feature_slice]
        return larger_mask, smaller_mask

    def _reach(self, bin_masks: Sequence[np.ndarray]) -> Reach:
        bits = 1 << np.arange(
            len(bin_masks), dtype=np.min_scalar_type(2 ** len(bin_masks) - 1)
        )
        return np.split(
            np.bitwise_or.reduce(np.array(bin_masks) * bits[:, None]),
            self._starts[1:-1],
        )

    def _sum_up(
        self, histogram_job: RepeatedJob, *levels: Sequence[np.ndarray]
    ) -> list[list]:
        """Compute a histogram of row counts and residual sums for each bin mask of each level, in a single job."""
        histograms = [
            np.zeros((2, len(bin_masks) * self._starts[-1])) for bin_masks in levels
        ]
        for block_sums in histogram_job.run([*map(self._reach, levels)]):
            for histogram, (indices, weights, totals) in zip(histograms, block_sums):
                np.add.at(histogram[0], indices, weights.astype(float))
                np.add.at(histogram[1], indices, totals)
        return [
            np.split(histogram, len(bin_masks), axis=1)
            for histogram, bin_masks in zip(histograms, levels)
        ]


class _SplitCandidates:
    """Candidate splits on one feature for all nodes of a level, from ``weights`` and ``totals`` by node and bin."""

    def __init__(
        self,
        weights: np.ndarray,
        totals: np.ndarray,
        is_code: bool,
        min_leaf_rows: float,
    ) -> None:
        # Histogram subtraction can leave rounding errors in empty bins.
        totals = np.where(weights != 0, totals, 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self._order = (
                np.argsort(totals / weights, kind="stable") if is_code else None
            )
            if is_code:
                weights, totals = (
                    np.take_along_axis(values, self._order, axis=1)
                    for values in (weights, totals)
                )
            n_left = weights.cumsum(axis=1)
            total_left = totals.cumsum(axis=1)
            n_right = n_left[:, -1:] - n_left
            total_right = total_left[:, -1:] - total_left
            gains = (
                (total_left / n_left - total_right / n_right) ** 2
                * n_left
                * n_right
                / n_left[:, -1:]
            )
        gains[(weights == 0) | (np.minimum(n_left, n_right) < min_leaf_rows)] = 0
        self.best_gains = gains.max(axis=1)
        self._lasts = (gains >= self.best_gains[:, None] * (1 - _TIE)).argmax(axis=1)
        self._weights = weights
        self._sides = ((n_left, total_left), (n_right, total_right))

    def split(self, node_idx: int, feature: int) -> tuple[Split, Node, Node]:
        """Return the node's best split on this feature, followed by its larger and smaller child."""
        last_left, (non_empty,) = (
            self._lasts[node_idx],
            self._weights[node_idx].nonzero(),
        )
        bins = non_empty if self._order is None else self._order[node_idx, non_empty]
        split_idx = non_empty.searchsorted(last_left) + 1
        left, right = (
            Node(n.item(node_idx, last_left), total.item(node_idx, last_left))
            for n, total in self._sides
        )
        left_is_smaller = left.n_rows <= right.n_rows
        smaller_bins = np.sort(
            bins[:split_idx] if left_is_smaller else bins[split_idx:]
        )
        split = Split(
            feature,
            self.best_gains.item(node_idx),
            smaller_bins,
            left_is_smaller,
            (bins[split_idx - 1], bins[split_idx]),
        )
        return (split, right, left) if left_is_smaller else (split, left, right)
