"""Two gradient-boosted tree models that predict rent from canton, city, area and room count.

One splits directly on sets of cantons and cities. The other target-encodes both with mean training rents.
:mod:`rentlens.models.boosting` trains the trees level by level across the cluster, and they are stored as an MLlib
model. Features with too many categories for MLlib's split lists are handled by :mod:`rentlens.models.wide_trees`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.models.bins import Bins, build_binned_blocks, fit_quantile_bins
from rentlens.models.boosting import boost
from rentlens.models.encodings import Encoding, TargetStatistics, fit_ordinal_encoding
from rentlens.models.leaf_tables import LeafTables
from rentlens.models.training_data import CATEGORIES, FEATURES, SEED, TARGET
from rentlens.models.tree_nodes import TreeNodes, to_mllib_model
from rentlens.models.wide_trees import DEPTH, WideTrees, boost_wide_trees
from rentlens.operators.joins import join_groups
from rentlens.operators.listings import SIZE_COLUMNS
from rentlens.runtime import checkpoint_frame, broadcast_if_small
from rentlens.sources.outputs import Version

_NUMERIC_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters shared by both model types.

    If a feature's cardinality exceeds ``max_listed_categories``, the category sets of its splits are stored in a table.
    Categories are never merged.
    """

    rounds: int = 500
    learning_rate: float = 0.05
    seed: int = SEED
    min_leaf_rows: int = 20
    max_listed_categories: int = 4_000


@dataclass(frozen=True)
class RentModel:
    """A fitted pipeline of two categorical encoders and a tree ensemble, with per-feature ``importance``.

    MLlib's built-in feature importance ignores the learning rate, so it overweights late trees that only fit noise.

    If the ``saved_nodes`` of the MLlib trees are provided, scoring uses leaf lookup tables, which is much faster than
    traversing the trees.
    """

    pipeline: PipelineModel
    importance: Mapping[str, float]
    saved_nodes: DataFrame | None = None

    @property
    def trees(self) -> GBTRegressionModel | WideTrees:
        """The tree ensemble, which is the last stage of the pipeline."""
        return self.pipeline.stages[-1]

    def predict(
        self,
        df: DataFrame,
        output_col: str = "predicted_price",
        only: Column | None = None,
    ) -> DataFrame:
        """Add the unrounded prediction. Supports streaming DataFrames and cantons or cities unseen in training.

        The prediction is null for rows that do not match the ``only`` condition.
        """
        if self.saved_nodes is None:
            scored = self.pipeline.transform(df)
        else:
            *encodings, assembler, _ = self.pipeline.stages
            lookup_expr = self._leaf_tables.prediction(assembler.getInputCols())
            scored = (
                PipelineModel(encodings)
                .transform(df)
                .withColumn("prediction", lookup_expr)
            )
        prediction = F.col("prediction")
        return scored.select(
            *df.columns,
            (prediction if only is None else F.when(only, prediction)).alias(
                output_col
            ),
        )

    def predict_many(
        self, df: DataFrame, output_col: str = "predicted_price"
    ) -> DataFrame:
        """Batch variant of :meth:`predict` that scores each distinct feature combination only once."""
        distinct_df = (
            df.select(*FEATURES)
            .distinct()
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
        return join_groups(
            df, broadcast_if_small(self.predict(distinct_df, output_col)), FEATURES
        )

    def save(self, version: Version) -> None:
        """Save the model. Its ``pipeline`` folder can also be read with ``PipelineModel.load``."""
        self.pipeline.save(version.path_of("pipeline"))
        version.write_json("importance.json", self.importance)

    @classmethod
    def load(cls, version: Version) -> RentModel:
        """Load a model written by :meth:`save`."""
        pipeline = PipelineModel.load(version.require("pipeline"))
        saved_nodes = None
        if isinstance(trees := pipeline.stages[-1], GBTRegressionModel):
            saved_nodes = version.load(
                f"pipeline/stages/{len(pipeline.stages) - 1}_{trees.uid}/data"
            )
        return cls(pipeline, version.read_json("importance.json"), saved_nodes)

    @cached_property
    def _leaf_tables(self) -> LeafTables:
        trees = self.trees
        return LeafTables.of_nodes(
            self.saved_nodes, trees.treeWeights, trees.numFeatures, trees.getMaxDepth()
        )


def fit_category_splits(
    train: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> RentModel:
    """Fit trees of up to 32 leaves with categorical splits on canton and city. Importance is the error reduction."""
    encodings = [fit_ordinal_encoding(train, column) for column in CATEGORIES]
    agg_df = _aggregate_training_rows(train, FEATURES)
    encoded_df = PipelineModel(encodings).transform(agg_df)
    n_codes = max(encoding.unseen for encoding in encodings)
    if n_codes > boosting.max_listed_categories:
        return _fit_high_cardinality_splits(encoded_df, encodings, boosting)
    trees, nodes_df = _fit_gbt(
        encoded_df, encodings, boosting, DEPTH, max(_NUMERIC_BINS, n_codes)
    )
    importance = TreeNodes(train.sparkSession, trees, FEATURES, nodes_df).shares(
        "error_removed"
    )
    return RentModel(
        PipelineModel([*encodings, _build_assembler(encodings), trees]),
        importance,
        nodes_df,
    )


def fit_target_statistics(
    train: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> RentModel:
    """Fit trees of depth 6 with target-encoded canton and city. Importance is the change in predictions.

    ``train`` must have a ``fold`` column. Training uses out-of-fold mean rents to avoid target leakage, while
    prediction uses the means over all folds.
    """
    statistics = TargetStatistics.fit(train, CATEGORIES, TARGET)
    agg_df = _aggregate_training_rows(train, [*FEATURES, "fold"])
    encodings = [statistics.encoding(column) for column in CATEGORIES]
    encoded_df = statistics.out_of_fold(
        agg_df, {encoding.column: encoding.feature for encoding in encodings}
    )
    trees, nodes_df = _fit_gbt(encoded_df, encodings, boosting, 6, _NUMERIC_BINS)
    importance = TreeNodes(train.sparkSession, trees, FEATURES, nodes_df).shares(
        "prediction_change"
    )
    return RentModel(
        PipelineModel([*encodings, _build_assembler(encodings), trees]),
        importance,
        nodes_df,
    )


MODEL_KINDS = {
    "category_splits": fit_category_splits,
    "target_statistics": fit_target_statistics,
}


def _fit_high_cardinality_splits(
    df: DataFrame, encodings: Sequence[Encoding], boosting: BoostingConfig
) -> RentModel:
    settings = boosting.rounds, boosting.learning_rate, boosting.min_leaf_rows
    trees, gains = boost_wide_trees(
        df, [encoding.feature for encoding in encodings], SIZE_COLUMNS, *settings
    )
    importance = {
        feature: gain / (sum(gains) or 1) for feature, gain in zip(FEATURES, gains)
    }
    return RentModel(PipelineModel([*encodings, trees]), importance)


def _aggregate_training_rows(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys``, using the mean rent as ``label`` and the row count as ``weight``.

    Under squared error this yields the same splits and leaves as the raw rows. Boosting makes thousands of passes over
    the data, and the size of this table is bounded by the number of distinct key combinations.
    """
    return checkpoint_frame(
        train.groupBy(*keys).agg(
            F.avg(TARGET).alias("label"), F.count("*").alias("weight")
        )
    )


def _fit_gbt(
    agg_df: DataFrame,
    encodings: Sequence[Encoding],
    boosting: BoostingConfig,
    depth: int,
    n_bins: int,
) -> tuple[GBTRegressionModel, DataFrame]:
    """Fit boosted trees on the encoded, aggregated rows and return the MLlib model and its saved nodes.

    Each category code gets its own bin, including the code for unseen values. Numeric features get up to ``n_bins``.
    """
    n_groups, n_rows = agg_df.agg(F.count("*"), F.sum("weight")).first()
    if not n_groups:
        raise ValueError("there are no training rows")
    category_bins = [
        Bins.of_values(enc.feature, np.arange(enc.unseen + 1), True)
        for enc in encodings
        if enc.is_code
    ]
    numeric_cols = [
        *(encoding.feature for encoding in encodings if not encoding.is_code),
        *SIZE_COLUMNS,
    ]
    bins_by_column = {
        bins.column: bins
        for bins in [*category_bins, *fit_quantile_bins(agg_df, numeric_cols, n_bins)]
    }
    features = [
        bins_by_column[column] for column in _build_assembler(encodings).getInputCols()
    ]
    settings = (
        boosting.rounds,
        boosting.learning_rate,
        min(boosting.min_leaf_rows, n_rows / 2),
    )
    trees = boost(
        build_binned_blocks(agg_df, n_groups, features), features, depth, *settings
    )
    return to_mllib_model(
        agg_df.sparkSession, trees, features, depth, boosting.learning_rate
    )


def _build_assembler(encodings: Sequence[Encoding]) -> VectorAssembler:
    input_cols = [*(encoding.feature for encoding in encodings), *SIZE_COLUMNS]
    return VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
