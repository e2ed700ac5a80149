"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each non-root ``node`` to ``root``, the smallest node in its component.

    Each iteration assigns every node its smallest neighbour as parent and replaces edge endpoints with their parents
    (Liu and Tarjan, 2019), which halves long paths. A high-degree node costs a partial aggregation and a skewed join
    that Spark can split.
    """
    node, other = F.col("node"), F.col("other")
    edges = materialise(_canonicalise_edges(edges))
    while True:
        parents = materialise(edges.groupBy("node").agg(F.min("other").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        if not edges_with_parents.filter(
            (other != F.col("parent")) | F.col("other_parent").isNotNull()
        ).count():
            return edges.withColumnRenamed("other", "root")
        updated_edges = edges_with_parents.select(
            F.when(other == F.col("parent"), node)
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("other_parent", other).alias("other"),
        )
        edges = materialise(_canonicalise_edges(updated_edges))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
