"""Boosted trees for high-cardinality categorical features, with the split category sets stored in DataFrames.

Unlike an MLlib model, these trees do not hold all split categories in one process. If a level's histograms fit on the
driver, :mod:`rentlens.models.boosting` trains the trees. Otherwise each level is an aggregation and a sorted scan:
rows are aggregated by node, feature and value, and values are sorted by mean target, so that the optimal binary split
is a prefix (Fisher, 1958). A single task scans each node's histogram and can spill to disk.

A split lists only the categories of its smaller child, so all others default to the larger child. The lists are encoded
as one bitmask per category and tree, in a table that is joined to the rows. Only the tree structure is collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.models.bins import Bins, build_binned_blocks, sum_weights_by_value
from rentlens.models.boosting import MIN_GAIN, RegressionTree, boost
from rentlens.operators.joins import join_groups
from rentlens.runtime import SizedCheckpoint, checkpoint_frame, measure

# A tree has at most 31 splits, so its bitmask fits in one integer.
DEPTH = 5
_N_NODES = 2 ** (DEPTH + 1)
_LEAF = -1

# With up to this many distinct values across all features, a level's histograms take at most 32 MB.
_MAX_COLLECTED_VALUES = 2**17

# Number of trees whose category lists are merged into one table, to keep query plans small.
_LISTS_PER_PLAN = 16


class Tree(NamedTuple):
    """An array-based tree: each node's split feature (``features``) and its threshold or leaf value (``numbers``).

    The root is node 1. From node n, listed categories and values above the threshold go to 2n + 1, the others to 2n.
    """

    features: list[int]
    numbers: list[float]


class WideTrees(Model, MLReadable, MLWritable):
    """A pipeline stage that adds ``prediction`` from categorical (``codes``) and then numeric (``sizes``) columns.

    ``masks`` has one row per feature and code listed by any split, with one bitmask per tree. Bit n represents node n.
    """

    def __init__(
        self,
        codes: Sequence[str],
        sizes: Sequence[str],
        trees: Sequence[Tree],
        masks: SizedCheckpoint,
    ) -> None:
        super().__init__()
        self.codes = codes
        self.sizes = sizes
        self.trees = trees
        self.masks = masks

    def write(self) -> MLWriter:
        """Return a writer that saves the model, with its masks as Parquet."""
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with :meth:`write`."""
        return _TreesReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, node_values = map(np.array, zip(*self.trees))
        mask_cols = [f"{code_col}_masks" for code_col in self.codes]
        n_categorical = len(self.codes)

        def predict(*columns: pa.Array) -> pa.Array:
            masks = [
                column.flatten().to_numpy().reshape(-1, len(features)).T
                for column in columns[:n_categorical]
            ]
            sizes = [
                column.to_numpy(zero_copy_only=False)
                for column in columns[n_categorical:]
            ]
            predictions = np.zeros(len(columns[0]))
            for tree_no, (feature, values) in enumerate(zip(features, node_values)):
                node = np.ones(len(predictions), np.int32)
                for _ in range(DEPTH):
                    branches = [mask[tree_no] >> node & 1 for mask in masks] + [
                        size > values[node] for size in sizes
                    ]
                    child = 2 * node + np.choose(feature[node], branches, mode="clip")
                    node = np.where(feature[node] == _LEAF, node, child)
                predictions += values[node]
            return pa.array(predictions)

        for feature, (code_col, mask_col) in enumerate(zip(self.codes, mask_cols)):
            masks_df = (
                self.masks.join_side()
                .filter(F.col("feature") == feature)
                .select("value", "masks")
            )
            dataset = join_groups(
                dataset, masks_df.toDF(code_col, mask_col), [code_col]
            )
        inputs = (
            F.coalesce(mask_col, F.array_repeat(F.lit(0), len(features)))
            for mask_col in mask_cols
        )
        return dataset.withColumn(
            "prediction", F.arrow_udf(predict, "double")(*inputs, *self.sizes)
        ).drop(*mask_cols)


class _TreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        settings = {
            name: getattr(self.instance, name) for name in ("codes", "sizes", "trees")
        }
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"settings": settings}
        )
        self.instance.masks.frame.write.parquet(f"{path}/masks")


class _TreesReader(MLReader):
    def load(self, path: str) -> WideTrees:
        settings = DefaultParamsReader.loadMetadata(path, self.sparkSession)["settings"]
        trees = [Tree(*tree) for tree in settings.pop("trees")]
        masks = self.sparkSession.read.parquet(f"{path}/masks")
        return WideTrees(trees=trees, masks=measure(masks), **settings)


def boost_wide_trees(
    agg_df: DataFrame,
    codes: Sequence[str],
    sizes: Sequence[str],
    rounds: int,
    learning_rate: float,
    min_leaf_rows: int,
) -> tuple[WideTrees, list[float]]:
    """Fit boosted trees and return the model and the error reduction per feature.

    The input must have ``label`` and ``weight`` columns and no nulls. As in MLlib, the first tree fits the label
    unscaled, and later trees take a step towards twice the residual.
    """
    values = measure(sum_weights_by_value(agg_df, [*codes, *sizes]))
    settings = (rounds, learning_rate, min_leaf_rows)
    if not values.n_rows:
        raise ValueError("there are no training rows")
    if values.n_rows > _MAX_COLLECTED_VALUES:
        return _boost_with_dataframes(agg_df, codes, sizes, *settings)
    return _boost_from_histograms(agg_df, codes, sizes, values.frame, settings)


def _boost_from_histograms(
    agg_df: DataFrame,
    codes: Sequence[str],
    sizes: Sequence[str],
    distinct: DataFrame,
    settings: tuple[int, float, int],
) -> tuple[WideTrees, list[float]]:
    """Boost with one bin per ``distinct`` value. Masks are offloaded from the driver in small batches of trees."""
    values_by_feature = dict(
        distinct.groupBy("feature").agg(F.collect_list("value")).collect()
    )
    values = [
        np.sort(values_by_feature[feature])
        for feature in range(len(codes) + len(sizes))
    ]
    features = [
        Bins.of_values(name, bin_values, name in codes)
        for name, bin_values in zip([*codes, *sizes], values)
    ]
    trees = []
    gains = [0.0] * len(features)
    mask_dfs = []
    tree_iter = boost(
        build_binned_blocks(agg_df, agg_df.count(), features),
        features,
        DEPTH,
        *settings,
    )
    while batch := list(islice(tree_iter, _LISTS_PER_PLAN)):
        masks = []
        for fitted_tree in (
            _renumber_threshold_children(tree, len(codes)) for tree in batch
        ):
            masks += _build_tree_masks(fitted_tree, len(trees), values[: len(codes)])
            trees.append(_outline(fitted_tree, values))
            for split in filter(
                None, (node.split for node in fitted_tree.nodes.values())
            ):
                gains[split.feature] += (
                    split.gain * fitted_tree.step * (2 - fitted_tree.step)
                )
        mask_dfs.append(
            checkpoint_frame(
                agg_df.sparkSession.createDataFrame(pa.concat_tables(masks)).coalesce(1)
            )
        )
    exploded = reduce(DataFrame.union, mask_dfs).select(
        "feature", "tree_no", F.inline(F.arrays_zip("value", "mask"))
    )
    return (
        WideTrees(codes, sizes, trees, measure(_masks_by_value(exploded, len(trees)))),
        gains,
    )


def _renumber_threshold_children(
    tree: RegressionTree, n_categorical: int
) -> RegressionTree:
    """Renumber nodes so that values above a threshold go to the odd child, even if it is the larger child."""
    nodes, stack = {}, [(1, 1)]
    while stack:
        old_no, new_no = stack.pop()
        nodes[new_no] = tree.nodes[old_no]
        if split := nodes[new_no].split:
            swapped = split.feature >= n_categorical and split.light_is_low
            stack += [
                (2 * old_no + branch, 2 * new_no + (branch ^ swapped))
                for branch in (0, 1)
            ]
    return tree._replace(nodes=nodes)


def _outline(tree: RegressionTree, values: Sequence[np.ndarray]) -> Tree:
    """Flatten a tree into arrays. Each threshold is the midpoint of the adjacent values observed at its node."""
    flat = Tree([_LEAF] * _N_NODES, [0.0] * _N_NODES)
    for node_no, (_, _, split) in tree.nodes.items():
        flat.features[node_no] = split.feature if split else _LEAF
        flat.numbers[node_no] = (
            values[split.feature].take(split.between).mean().item()
            if split
            else tree.value(node_no)
        )
    return flat


def _build_tree_masks(
    tree: RegressionTree, tree_no: int, codes: Sequence[np.ndarray]
) -> Iterator[pa.Table]:
    """Yield a one-row table per categorical feature, with ``value`` and ``mask`` arrays for the listed codes."""
    for feature, values in enumerate(codes):
        masks = np.zeros(len(values), np.uint32)
        for node_no, (_, _, split) in tree.nodes.items():
            if split and split.feature == feature:
                masks[split.light] |= 1 << node_no
        arrays = {
            "value": [values[masks > 0]],
            "mask": [masks[masks > 0].view(np.int32)],
        }
        yield pa.table(
            {"feature": np.int32([feature]), "tree_no": np.int32([tree_no]), **arrays}
        )


def _boost_with_dataframes(
    agg_df: DataFrame,
    codes: Sequence[str],
    sizes: Sequence[str],
    rounds: int,
    learning_rate: float,
    min_leaf_rows: int,
) -> tuple[WideTrees, list[float]]:
    values = F.array(*codes, *sizes).cast("array<double>").alias("values")
    rows = checkpoint_frame(
        agg_df.select(
            values, "weight", F.col("label").alias("residual"), F.lit(1).alias("node")
        )
    )
    (mean,) = rows.agg(
        F.sum(F.col("residual") * F.col("weight")) / F.sum("weight")
    ).first()
    trees = []
    split_dfs = []
    gains = np.zeros(len(codes) + len(sizes))
    for tree_no in range(rounds):
        step, root = (2 * learning_rate, 0.0) if tree_no else (1.0, mean)
        fitted_tree = _fit_tree(rows, root, len(codes), min_leaf_rows)
        scales = np.where(np.equal(fitted_tree.features, _LEAF), step, 1)
        trees.append(
            Tree(fitted_tree.features, (scales * fitted_tree.numbers).tolist())
        )
        split_dfs.append(fitted_tree.listed.withColumn("tree_no", F.lit(tree_no)))
        np.add.at(
            gains, fitted_tree.features, np.array(fitted_tree.gains) * step * (2 - step)
        )
        residual = F.col("residual") - F.lit(trees[-1].numbers)[F.col("node")]
        rows = fitted_tree.rows.withColumns({"residual": residual, "node": F.lit(1)})
        if len(trees) % _LISTS_PER_PLAN == 0:
            last_batch = slice(-_LISTS_PER_PLAN, None)
            split_dfs[last_batch] = [
                measure(
                    reduce(DataFrame.union, split_dfs[last_batch]).repartition("value")
                ).frame
            ]
            rows = checkpoint_frame(rows)
    return (
        WideTrees(
            codes,
            sizes,
            trees,
            measure(_masks(reduce(DataFrame.union, split_dfs), rounds)),
        ),
        gains.tolist(),
    )


class _TreeFitResult(NamedTuple):
    """A fitted tree with per-node gains, its split categories (``listed``) and the ``rows`` assigned to leaves."""

    features: list[int]
    numbers: list[float]
    gains: list[float]
    listed: DataFrame
    rows: DataFrame


def _fit_tree(
    rows: DataFrame, root: float, n_categorical: int, min_leaf_rows: int
) -> _TreeFitResult:
    """Fit one tree to the residuals, level by level. ``root`` is the mean residual."""
    features = [_LEAF] * _N_NODES
    values = [root] * _N_NODES
    gains = [0.0] * _N_NODES
    split_dfs = []
    node = F.col("node")
    for level in range(DEPTH):
        best_splits = measure(
            _find_best_split_values(
                rows.filter(node >= 2**level), n_categorical, min_leaf_rows
            )
        )
        split_dfs.append(
            best_splits.frame.filter(F.col("feature") < n_categorical).select(
                "feature", "value", "node"
            )
        )
        if not best_splits.n_rows:
            break
        for split in best_splits.frame.drop("value").distinct().collect():
            features[split.node], values[split.node], gains[split.node] = (
                split.feature,
                split.threshold,
                split.gain,
            )
            values[2 * split.node], values[2 * split.node + 1] = (
                split.other_mean,
                split.turning_mean,
            )
        feature = F.lit(features)[node]
        branches_df = best_splits.join_side().select(
            "node", "value", F.lit(1).alias("turn")
        )
        routed_df = rows.withColumn("value", F.get("values", feature)).join(
            branches_df, ["node", "value"], "left"
        )
        child = F.when(F.isnull("value"), node).otherwise(
            2 * node + F.zeroifnull("turn")
        )
        rows = checkpoint_frame(
            routed_df.withColumn("node", child).select(*rows.columns)
        )
    return _TreeFitResult(
        features, values, gains, reduce(DataFrame.union, split_dfs), rows
    )


def _find_best_split_values(
    rows: DataFrame, n_categorical: int, min_leaf_rows: int
) -> DataFrame:
    """Return each ``value`` that its node's best split routes to the odd child, with the split's statistics.

    Ties are broken by the lowest feature index, then the shortest prefix.
    """
    histogram_df = (
        rows.select(
            "node",
            "weight",
            "residual",
            F.posexplode("values").alias("feature", "value"),
        )
        .groupBy("node", "feature", "value")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(F.col("weight") * F.col("residual")).alias("total"),
        )
        .repartition("node")
    )
    is_categorical = F.col("feature") < n_categorical
    value = F.col("value")
    window = Window.partitionBy("node", "feature").orderBy(
        F.when(is_categorical, F.col("total") / F.col("n")), value
    )
    prefix = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidates_df = histogram_df.select(
        "node",
        "feature",
        "value",
        F.row_number().over(window).alias("place"),
        ((value + F.lead(value).over(window)) / 2).alias("threshold"),
        *(F.sum(name).over(prefix).alias(f"{name}_low") for name in ("n", "total")),
        *(
            (F.sum(name).over(unbounded) - F.sum(name).over(prefix)).alias(
                f"{name}_high"
            )
            for name in ("n", "total")
        ),
    )
    n_low, n_high = F.col("n_low"), F.col("n_high")
    mean_low = F.col("total_low") / n_low
    mean_high = F.try_divide("total_high", n_high)
    gain = (mean_low - mean_high) ** 2 * n_low * n_high / (n_low + n_high)
    low_is_odd = is_categorical & (n_low <= n_high)
    split = F.struct(
        gain.alias("gain"),
        (-F.col("feature")).alias("minus_feature"),
        (-F.col("place")).alias("minus_place"),
        "threshold",
        low_is_odd.alias("low_turns"),
        F.when(low_is_odd, mean_low).otherwise(mean_high).alias("turning_mean"),
        F.when(low_is_odd, mean_high).otherwise(mean_low).alias("other_mean"),
    )
    valid_split = F.when(
        (F.least(n_low, n_high) >= max(min_leaf_rows, 1)) & (gain > MIN_GAIN), split
    )
    return (
        candidates_df.withColumn(
            "best", F.max(valid_split).over(Window.partitionBy("node"))
        )
        .filter(
            "feature = -best.minus_feature AND (place <= -best.minus_place) = best.low_turns"
        )
        .select(
            "node",
            "feature",
            "value",
            "best.gain",
            "best.threshold",
            "best.turning_mean",
            "best.other_mean",
        )
    )


def _masks(listed: DataFrame, n_trees: int) -> DataFrame:
    tree_masks_df = listed.groupBy("feature", "value", "tree_no").agg(
        F.expr("bit_or(shiftleft(1, node)) AS mask")
    )
    return _masks_by_value(tree_masks_df, n_trees)


def _masks_by_value(tree_masks_df: DataFrame, n_trees: int) -> DataFrame:
    def get_tree_mask(tree_no: Column) -> Column:
        return F.coalesce(F.try_element_at("by_tree", tree_no), F.lit(0))

    return (
        tree_masks_df.groupBy("feature", "value")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tree_no", "mask"))).alias(
                "by_tree"
            )
        )
        .select(
            "feature",
            "value",
            F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)), get_tree_mask).alias(
                "masks"
            ),
        )
    )
