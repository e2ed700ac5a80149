"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

If a source's target is 1.6 times its size, every document is included once, and documents whose hash is below a
threshold are included again. The threshold is found from histograms of word counts per hash bucket, refining only the
boundary bucket where the cumulative count crosses the budget. Documents are never sorted or partitioned by source, so
source skew adds no cost. Samples are nested: for a fixed seed, a larger target yields a superset of a smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    WORD,
    key_columns,
    materialise,
    unique_column_name,
    text_or_empty,
)
from rentlens.llm.expressions import index_range
from rentlens.operators.joins import join_groups
from rentlens.operators.selection import with_global_row_number
from rentlens.runtime import SizedCheckpoint, broadcast_if_small, measure

_DRAW_BITS = 60
_BUCKET_BITS = 10


class SourceMix:
    """A weighted sample of ``docs``, which must also have a ``source`` column. Sizes are measured in words.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where unlisted sources have weight 0, or a sequence
    assigned cyclically to the sources in code point order. A total of ``budget`` times the corpus size is allocated by
    weight. Each target is capped at ``max_epochs`` times its source's size, and the excess goes to the other sources.

    Null is treated as a regular source and sorts last. Null and empty texts have size 0, and a source with no words
    contributes no rows. Each source is within half a document of its target. Duplicate rows all count towards the sizes
    and are sampled together. Empty input yields an empty mix. The result is deterministic for the same rows and seed.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> None:
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be at least 1"
            )
        self._docs, self._seed = docs, seed
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
        self._sizes = materialise(
            docs.select(
                "doc_id", "source", word_count.alias("size"), self._draw().alias("draw")
            )
        )
        sources = _with_weights(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
        )
        self._plan = _with_thresholds(
            self._sizes, _with_targets(measure(sources).frame, budget, max_epochs)
        )

    def allocation(self) -> DataFrame:
        """Return each row's doc_id, source, size, source size and target, ``copies`` and sampled words (``taken``)."""
        joined = join_groups(self._sizes, self._plan.join_side(), ["source"])
        copies = _copy_count(F.col("draw"), F.col("epochs"), F.col("threshold"))
        sampled_words = copies * F.col("size")
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            sampled_words.alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one row per copy, adding or replacing ``epoch`` as the zero-based copy index."""
        plan_col = unique_column_name(self._docs, "plan")
        plan = self._plan.join_side().select(
            F.struct("source", "epochs", "threshold").alias(plan_col)
        )
        joined = self._docs.join(
            plan, F.col("source").eqNullSafe(plan[plan_col]["source"]), "left"
        )
        copies = _copy_count(
            self._draw(), plan[plan_col]["epochs"], plan[plan_col]["threshold"]
        )
        return joined.withColumn("epoch", F.explode(index_range(copies))).drop(plan_col)

    def _draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), *key_columns()), 64 - _DRAW_BITS
        )


def _copy_count(sample_hash: Column, epochs: Column, threshold: Column) -> Column:
    return epochs + (sample_hash < threshold).cast("bigint")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = broadcast_if_small(
            weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        )
        weighted = join_groups(sources, source_weights, ["source"])
    else:
        if not weights:
            raise ValueError("weights must not be empty")
        numbered = with_global_row_number(
            sources, [F.asc_nulls_last("source")], "place"
        )
        weight_array = F.lit([float(weight) for weight in weights])
        weighted = numbered.withColumn(
            "weight", weight_array[F.col("place") % len(weights)]
        )
    return weighted.select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    rate, prev_n_capped = 0.0, None
    while math.isfinite(rate):
        is_capped = weight * rate > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if n_capped == prev_n_capped:
            break
        rate = (
            max(rate, remaining_words / uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        prev_n_capped = n_capped
    target = F.when(weight > 0, F.least(weight * rate, cap.cast("double"))).otherwise(
        0.0
    )
    return sources.select("source", "source_size", target.alias("target"))


def _with_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> SizedCheckpoint:
    """Add each source's number of full ``epochs`` and the hash ``threshold`` below which a row gets an extra copy.

    While a source is unresolved (``open``), its threshold is the lower bound of the boundary bucket and ``owed`` is the
    number of words still to sample from that bucket.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - epochs * F.col("source_size")
    initial_state = {
        "epochs": epochs,
        "owed": remaining_words,
        "threshold": F.lit(0).cast("bigint"),
        "open": remaining_words > 0,
    }
    plan = measure(targets.withColumns(initial_state))
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if plan.frame.filter("open").isEmpty():
            break
        refined = join_groups(
            plan.frame, _refine_boundary_buckets(doc_sizes, plan, shift), ["source"]
        )
        updates = {
            name: F.coalesce(f"next_{name}", name) for name in ("owed", "threshold")
        }
        updates["open"] = F.coalesce("next_open", F.lit(False))
        plan = measure(refined.withColumns(updates).select(*plan.frame.columns))
    return plan


def _refine_boundary_buckets(
    doc_sizes: DataFrame, plan: SizedCheckpoint, shift: int
) -> DataFrame:
    """Split each unresolved source's boundary bucket and find the sub-bucket that exhausts its remaining budget."""
    bounds = plan.join_side().filter("open").select("source", "threshold", "owed")
    in_boundary_bucket = (F.col("draw") - F.col("threshold")).between(
        0, 2 ** (shift + _BUCKET_BITS) - 1
    )
    histogram = (
        join_groups(doc_sizes.filter(F.col("size") > 0), bounds, ["source"], "inner")
        .filter(in_boundary_bucket)
        .groupBy("source", "owed", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    bucket_words = F.col("words")
    remaining = F.col("next_owed")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy("source").orderBy("bucket"))
        - bucket_words
    )
    boundary = histogram.withColumn(
        "next_owed", F.col("owed") - preceding_words
    ).filter((remaining >= 0) & (remaining < bucket_words))
    is_splittable = F.col("lowest") < F.col("highest")
    rounded_threshold = F.col("lowest") + (2 * remaining >= bucket_words).cast("bigint")
    threshold = F.when(is_splittable, F.shiftleft("bucket", shift)).otherwise(
        rounded_threshold
    )
    return boundary.select(
        "source",
        remaining,
        threshold.alias("next_threshold"),
        is_splittable.alias("next_open"),
    )
