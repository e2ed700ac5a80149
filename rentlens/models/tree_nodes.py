"""Read and write the nodes of boosted trees in MLlib's Parquet model format."""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.models.bins import Bins
from rentlens.models.boosting import RegressionTree
from rentlens.runtime import BROADCAST_BYTES, checkpoint_frame, create_scratch_folder
from rentlens.sources.tables import literal_table

log = logging.getLogger(__name__)

_LEFT_CATEGORIES_FIELD = "split.leftCategoriesOrThreshold"
_SPLIT_FIELDS = {
    "featureIndex": pa.int32(),
    "leftCategoriesOrThreshold": pa.list_(pa.float64()),
    "numCategories": pa.int32(),
}
_NODE_FIELDS = {
    "id": pa.int32(),
    "prediction": pa.float64(),
    "impurity": pa.float64(),
    "impurityStats": pa.list_(pa.float64()),
    "rawCount": pa.int64(),
    "gain": pa.float64(),
    "leftChild": pa.int32(),
    "rightChild": pa.int32(),
    "split": pa.struct(_SPLIT_FIELDS),
}
_SAVED_NODES_SCHEMA = pa.schema(
    {"treeID": pa.int32(), "nodeData": pa.struct(_NODE_FIELDS)}
)


class TreeNodes:
    """Node-level statistics for trees boosted with squared error loss on the given ``features``.

    ``outline`` has one row per node, so its size depends on the number of rounds and the depth, not on the data:

    - ``tree_no``, starting at 1, and ``node_no``: 1 for the root, and 2n and 2n + 1 for the children of node n;
    - ``feature``: the split feature, null for a leaf, and ``n_rows``: the number of training rows in the node;
    - ``node_value``: a leaf's contribution to the prediction, or the mean contribution over an internal node's rows;
    - ``prediction_change``: the squared change in node value caused by a split, summed over its rows;
    - ``error_removed``: the reduction in squared training error from a split.

    If ``nodes_df`` is not provided, the model is first saved to a scratch folder and its nodes are read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        trees: GBTRegressionModel,
        features: Sequence[str],
        nodes_df: DataFrame | None = None,
    ) -> None:
        if nodes_df is None:
            trees.save(path := f"{create_scratch_folder(spark, 'trees')}/fitted")
            nodes_df = spark.read.parquet(f"{path}/data")
        self._trees = trees
        self._features = features
        self._nodes = nodes_df
        self.outline = checkpoint_frame(self._outline())

    def shares(self, metric: str) -> dict[str, float]:
        """Return each feature's share of ``prediction_change`` or ``error_removed``. Unused features get 0."""
        totals = dict(self.outline.groupBy("feature").sum(metric).collect())
        return {
            feature: totals.get(feature, 0.0) / (sum(totals.values()) or 1)
            for feature in self._features
        }

    def n_listed_categories(self) -> int:
        """Count the categories listed across all splits. This is the only part of a model that grows with the data."""
        return _count_split_categories(self._nodes)

    def _outline(self) -> DataFrame:
        """Build the node table. The first tree fits the target unscaled; later ones step towards twice the residual."""
        nodes, node = F.col("nodes"), F.col("node")

        def append_child_id(ids: Column, node_no: Column) -> Column:
            parent = F.get(nodes, F.get(ids, F.shiftright(node_no, 1) - 1))
            return F.array_append(
                ids,
                F.when(node_no % 2 == 0, parent["leftChild"]).otherwise(
                    parent["rightChild"]
                ),
            )

        fields = [
            "id",
            "leftChild",
            "rightChild",
            "prediction",
            "gain",
            "split.featureIndex",
        ]
        flat_df = self._nodes.select("treeID", "nodeData.*").withColumn(
            "weight", F.col("impurityStats")[0]
        )
        trees = flat_df.groupBy("treeID").agg(
            F.sort_array(F.collect_list(F.struct(*fields, "weight"))).alias("nodes")
        )
        node_numbers = F.sequence(
            F.lit(2), F.lit(2 ** (self._trees.getMaxDepth() + 1) - 1)
        )
        ids = F.aggregate(
            node_numbers, F.array(F.lit(0)).cast("array<int>"), append_child_id
        )
        exploded = trees.select("*", F.posexplode(ids).alias("place", "id")).withColumn(
            "node", F.get(nodes, F.col("id"))
        )

        is_first = F.col("treeID") == 0
        step = F.when(is_first, 1.0).otherwise(self._trees.getStepSize())
        children = [F.get(nodes, node[side]) for side in ("leftChild", "rightChild")]
        change = sum(
            child["weight"] * (step * (child["prediction"] - node["prediction"])) ** 2
            for child in children
        )
        reduction = (
            F.greatest(node["gain"], F.lit(0))
            * node["weight"]
            * F.when(is_first, 1).otherwise(step - step**2)
        )
        return exploded.filter(node.isNotNull()).select(
            (F.col("treeID") + 1).alias("tree_no"),
            (F.col("place") + 1).alias("node_no"),
            F.get(F.lit(list(self._features)), node["featureIndex"]).alias("feature"),
            F.round(node["weight"]).cast("bigint").alias("n_rows"),
            (step * node["prediction"]).alias("node_value"),
            F.zeroifnull(change).alias("prediction_change"),
            reduction.alias("error_removed"),
        )


def to_mllib_model(
    spark: SparkSession,
    trees: Iterable[RegressionTree],
    features: Sequence[Bins],
    depth: int,
    learning_rate: float,
) -> tuple[GBTRegressionModel, DataFrame]:
    """Convert fitted trees to an MLlib model and return it with its saved nodes. Node variance is stored as NaN.

    A categorical split lists only the categories seen in its smaller child, so all others default to the larger child.
    Routing those to the higher-priced child would accumulate a large bias over hundreds of trees.
    """

    def build_metadata(class_name: str, settings: dict, **counts: int) -> str:
        identity = {
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "timestamp": time.time_ns() // 10**6,
        }
        params = {
            "paramMap": {"impurity": "variance", "maxDepth": depth, **settings},
            "defaultParamMap": {},
        }
        class_info = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        return json.dumps({**class_info, **identity, **params, **counts})

    batches, tree_meta = [], []
    for tree_id, tree in enumerate(trees):
        weight = float(learning_rate) if tree_id else 1.0
        rows = [
            {"treeID": tree_id, "nodeData": node}
            for node in _serialize_nodes(tree, features, tree.step / weight)
        ]
        batches.append(pa.RecordBatch.from_pylist(rows, _SAVED_NODES_SCHEMA))
        tree_meta.append(
            (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        )
    settings = {
        "lossType": "squared",
        "maxIter": len(batches),
        "stepSize": float(learning_rate),
    }
    model_meta = build_metadata(
        "GBTRegressionModel", settings, numFeatures=len(features), numTrees=len(batches)
    )

    folder = create_scratch_folder(spark, "trees")
    nodes_df = spark.createDataFrame(pa.Table.from_batches(batches))
    nodes_df.coalesce(1).write.parquet(f"{folder}/data")
    literal_table(spark, tree_meta, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{folder}/treesMetadata")
    literal_table(spark, [(model_meta,)], "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    n_categories = _count_split_categories(
        saved_nodes := spark.read.parquet(f"{folder}/data")
    )
    level = logging.WARNING if 8 * n_categories > BROADCAST_BYTES else logging.INFO
    log.log(
        level,
        "the splits list %d categories, which every executor that scores must hold",
        n_categories,
    )
    return GBTRegressionModel.load(folder), saved_nodes


def _serialize_nodes(
    tree: RegressionTree, features: Sequence[Bins], scale: float
) -> Iterator[tuple]:
    """Yield MLlib node records for a tree fitted to ``scale`` times the residuals.

    Listed categories and values up to the threshold go to the left child.
    """

    def get_children(node_no: int) -> tuple[int, ...]:
        if not (split := tree.nodes[node_no].split):
            return ()
        smaller, larger = 2 * node_no + 1, 2 * node_no
        return (
            (smaller, larger)
            if features[split.feature].is_code or split.light_is_low
            else (larger, smaller)
        )

    def traverse_preorder(node_no: int) -> list[int]:
        return [
            node_no,
            *(
                descendant
                for child in get_children(node_no)
                for descendant in traverse_preorder(child)
            ),
        ]

    ids = {node_no: node_id for node_id, node_no in enumerate(traverse_preorder(1))}
    for node_no, node_id in ids.items():
        n_rows, total, split = tree.nodes[node_no]
        fields = (
            node_id,
            scale * total / n_rows,
            math.nan,
            [n_rows, scale * total, math.nan],
            round(n_rows),
        )
        if not split:
            yield *fields, -1.0, -1, -1, (-1, [], -1)
            continue
        edges = features[split.feature].edges
        is_categorical = features[split.feature].is_code
        rule = (
            (split.light.astype(float), len(edges) + 1)
            if is_categorical
            else ([edges[split.between[0]]], -1)
        )
        yield *fields, scale**2 * split.gain / n_rows, *map(
            ids.get, get_children(node_no)
        ), (split.feature, *rule)


def _count_split_categories(nodes_df: DataFrame) -> int:
    categorical_splits = nodes_df.filter(F.col("nodeData.split.numCategories") > 0)
    return categorical_splits.agg(
        F.zeroifnull(F.sum(F.size(f"nodeData.{_LEFT_CATEGORIES_FIELD}")))
    ).first()[0]
