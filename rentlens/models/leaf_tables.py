"""Boosted-tree inference using a few table lookups per row instead of traversing every tree.

The split thresholds of all trees divide each feature into bins. Each bin stores one bitmask of reachable leaves per
tree. The bitwise AND of a row's masks has a single bit set, which identifies its leaf (Lucchese et al., 2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of masks combined per chunk, sized to fit in a CPU core's cache.
_MASKS_PER_STEP = 2**15


class LeafTables(NamedTuple):
    """Lookup tables of per-feature bin ``edges`` and ``masks`` (by bin and tree), plus ``values`` (by tree and leaf)."""

    edges: Sequence[np.ndarray]
    masks: Sequence[np.ndarray]
    values: np.ndarray

    @classmethod
    def of_nodes(
        cls,
        nodes_df: DataFrame,
        tree_weights: Sequence[float],
        n_features: int,
        max_depth: int,
    ) -> LeafTables:
        """Build the lookup tables from nodes in MLlib's saved format. Supports trees up to six levels deep."""
        fields = (
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild", "split.*")
        )
        flattened = nodes_df.select("treeID", *fields).withColumnRenamed(
            "leftCategoriesOrThreshold", "test"
        )
        nodes = {
            (node.treeID, node.id): node
            for node in flattened.toArrow().to_pandas().itertuples()
        }
        edges = [
            _bin_edges_from_splits(
                [node for node in nodes.values() if node.featureIndex == feature]
            )
            for feature in range(n_features)
        ]
        mask_dtype = np.min_scalar_type(2**2**max_depth - 1)
        values = np.zeros((len(tree_weights), 2**max_depth))
        unreachable_masks = [
            np.zeros((len(tree_weights), len(bin_edges) + 1), mask_dtype)
            for bin_edges in edges
        ]

        def visit_node(tree_id: int, node_id: int, start_bit: int, n_bits: int) -> None:
            """Encode a subtree in ``n_bits`` bits from ``start_bit``. A leaf uses the first bit; children get half each."""
            node = nodes[tree_id, node_id]
            child_bits = n_bits // 2
            if node.leftChild < 0:
                values[tree_id, start_bit] = tree_weights[tree_id] * node.prediction
                unreachable_masks[0][tree_id] |= mask_dtype.type(
                    2**n_bits - 2 << start_bit
                )
                return
            bin_edges = edges[node.featureIndex]
            left_bins = (
                node.test.astype(int)
                if node.numCategories > 0
                else slice(bin_edges.searchsorted(node.test[0]) + 1)
            )
            excluded_leaves = np.full(
                len(bin_edges) + 1, 2**child_bits - 1 << start_bit, mask_dtype
            )
            excluded_leaves[left_bins] <<= child_bits
            unreachable_masks[node.featureIndex][tree_id] |= excluded_leaves
            visit_node(tree_id, node.leftChild, start_bit, child_bits)
            visit_node(tree_id, node.rightChild, start_bit + child_bits, child_bits)

        for tree_id in range(len(tree_weights)):
            visit_node(tree_id, 0, 0, 2**max_depth)
        return cls(
            edges, [np.ascontiguousarray(~mask.T) for mask in unreachable_masks], values
        )

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Sum each row's leaf values across all trees. As in MLlib, a missing number is treated as above every threshold."""
        edges, masks, values = self
        offsets = np.arange(0, values.size, values.shape[1])
        chunk_size = max(1, _MASKS_PER_STEP // len(values))

        def predict(*columns: pa.Array) -> pa.Array:
            bins = [
                bin_edges.searchsorted(column.to_numpy(zero_copy_only=False))
                for bin_edges, column in zip(edges, columns)
            ]
            predictions = np.empty(len(bins[0]))
            for start in range(0, len(predictions), chunk_size):
                leaf_mask, *other_masks = (
                    table.take(bin_ids[start : start + chunk_size], axis=0)
                    for table, bin_ids in zip(masks, bins)
                )
                for mask in other_masks:
                    leaf_mask &= mask
                leaf_mask -= 1
                predictions[start : start + chunk_size] = values.take(
                    np.bitwise_count(leaf_mask) + offsets
                ).sum(axis=1)
            return pa.array(predictions)

        return F.arrow_udf(predict, "double")(
            *(F.col(name).cast("double") for name in feature_cols)
        )


def _bin_edges_from_splits(splits: Sequence[tuple]) -> np.ndarray:
    """Return one feature's bin edges: its distinct split thresholds, or the midpoints between its category codes."""
    if splits and splits[0].numCategories > 0:
        return np.arange(splits[0].numCategories - 1) + 0.5
    return np.unique([split.test[0] for split in splits])
