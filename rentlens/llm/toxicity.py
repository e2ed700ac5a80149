"""Toxicity scoring based on the likelihood ratio between toxic and non-toxic language models.

The models come from :mod:`rentlens.llm.kneser_ney`. Logistic calibration converts their per-word log-likelihood ratio
to a probability. The calibration is fitted on a 20% holdout scored by models trained on the rest, while the final
models are trained on all examples. If the count table is small enough, it is broadcast and scoring takes one pass with
no shuffle. Otherwise the counts for each text are looked up with a join. Both strategies give the same scores.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.arrays import gram_hashes, hash_normalised_words
from rentlens.llm.batches import Columns, map_batches, map_chunks, apply_text_udf
from rentlens.llm.corpus import (
    materialise,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from rentlens.llm.kneser_ney import (
    ClassModels,
    CountShard,
    SmoothingConfig,
    Tokens,
    build_count_table,
    extract_bigrams,
)
from rentlens.runtime import broadcast_if_small, release_staged

# At this limit, the counts take 160 to 190 MB per Python worker.
MAX_BROADCAST_KEYS = 16_000_000
_KEYS_PER_SHARD = 100_000

_LOG_RATIO_SCHEMA = "log_ratio double, n_words bigint"
_MINHASH_SHINGLE_WORDS = 5
_CALIBRATION_FOLDS = 5
_FINAL_FIT, _TRIAL_FIT = 0, 1
_SLOPE_PENALTY = 1e-3

# Pseudo-count of neutral words added to each text, so one unusual word cannot dominate a short text.
_NEUTRAL_WORDS = 30

# Ratios beyond this scale are compressed logarithmically, so outliers do not dominate the calibration.
_RATIO_SCALE = 0.01


class LanguageModels:
    """Per-class language models that score a corpus from a count table."""

    def __init__(
        self,
        counts: DataFrame,
        smoothing: SmoothingConfig,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> None:
        self.counts = counts
        self.smoothing = smoothing
        n_keys = counts.count()
        self._shards = (
            _broadcast_shards(counts, n_keys) if n_keys <= max_broadcast_keys else None
        )

    def with_log_ratio(self, docs: DataFrame, fit_index: int = _FINAL_FIT) -> DataFrame:
        """Add ``log_ratio`` and ``n_words``; see :meth:`ClassModels.log_ratios`."""
        shards, smoothing = self._shards, self.smoothing

        def score_from_broadcast(texts: pa.Array) -> Columns:
            return ClassModels(
                [shard.value for shard in shards], smoothing, fit_index
            ).log_ratios(texts)

        def score_from_entries(texts: pa.Array, entries: pa.Array) -> Columns:
            batch_shard = CountShard.of(pa.Table.from_struct_array(entries.flatten()))
            return ClassModels([batch_shard], smoothing, fit_index).log_ratios(texts)

        if shards is not None:
            return expand_struct(
                docs,
                apply_text_udf(
                    score_from_broadcast, _LOG_RATIO_SCHEMA, _valid_utf8_text()
                ),
            )
        lookup_col = unique_column_name(docs, "findings")
        entries_by_hash = materialise(self._entries_per_text(docs)).select(
            F.struct("*").alias(lookup_col)
        )
        joined = docs.join(
            entries_by_hash,
            F.xxhash64(_valid_utf8_text()) == F.col(lookup_col)["text_hash"],
            "left",
        )
        return expand_struct(
            joined,
            apply_text_udf(
                score_from_entries,
                _LOG_RATIO_SCHEMA,
                _valid_utf8_text(),
                F.col(lookup_col)["entries"],
            ),
        ).drop(lookup_col)

    def _entries_per_text(self, docs: DataFrame) -> DataFrame:
        stem_bytes = self.smoothing.stem_bytes

        def extract_lookup_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
            tokens = Tokens.of(batch["text"], stem_bytes)
            for keys in (keys for level in tokens.levels() for keys in level):
                distinct_keys = (
                    pa.table({"row": tokens.owners, "key": keys})
                    .group_by(["row", "key"])
                    .aggregate([])
                )
                yield batch["text_hash"].take(
                    distinct_keys["row"].to_numpy()
                ), distinct_keys["key"].to_numpy()

        texts = (
            docs.select(_valid_utf8_text().alias("text"))
            .distinct()
            .withColumn("text_hash", F.xxhash64("text"))
        )
        lookup_keys = map_chunks(
            texts, extract_lookup_keys, "text_hash bigint, key bigint"
        )
        entries = F.collect_list(F.struct(*self.counts.columns)).alias("entries")
        return (
            lookup_keys.join(self.counts.hint("merge"), "key")
            .groupBy("text_hash")
            .agg(entries)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration coefficients that map their damped log-ratio to toxicity log-odds."""

    language_models: LanguageModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio``, ``n_words`` and ``score``, the probability that the text is toxic. Only ``text`` is used.

        A null, empty or wordless text gets a log-ratio of 0 and the baseline score. Rows are scored independently, so
        duplicate rows get the same score. Other columns pass through unless they share a name with an output column.
        Empty input gives an empty result.
        """
        log_odds = self.slope * _damped_log_ratio() + self.intercept
        return self.language_models.with_log_ratio(docs).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored, and an id with
    conflicting labels is treated as toxic. Texts are deduplicated within each class. If there are too few examples to
    fit a positive slope, the calibration falls back to slope 1 with the smoothed toxic class prior as its baseline. If
    either class is missing, every text gets that prior. ``max_broadcast_keys`` affects memory and speed, not scores.
    """
    examples = materialise(_sample_training_examples(docs, labels, max_examples))
    is_holdout = F.col("is_held_back")
    counts = build_count_table(
        extract_bigrams(examples, smoothing.stem_bytes), fits=[F.lit(True), ~is_holdout]
    )
    models = LanguageModels(counts, smoothing, max_broadcast_keys)
    scored_holdout = models.with_log_ratio(examples.filter(is_holdout), _TRIAL_FIT)
    calibration_points = (
        scored_holdout.groupBy(F.round(_damped_log_ratio(), 3), "label")
        .count()
        .collect()
    )
    n_non_toxic, n_toxic = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    release_staged(examples)
    fallback_coefs = float(n_toxic > 0 and n_non_toxic > 0), math.log(
        (n_toxic + 1) / (n_non_toxic + 1)
    )
    return ToxicityModel(
        models,
        *(
            _fit_logistic_regression(
                *np.array(sorted(calibration_points), float).reshape(-1, 3).T
            )
            or fallback_coefs
        ),
    )


def _broadcast_shards(counts: DataFrame, n_keys: int) -> list[Broadcast[CountShard]]:
    """Serialise the count shards on the executors, broadcast them one at a time and release the count table."""

    def serialise_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if entries := list(batches):
            yield [[pickle.dumps(CountShard.of(pa.Table.from_batches(entries)))]]

    partition_bits = max((n_keys // _KEYS_PER_SHARD).bit_length(), 1)
    partitioned = counts.repartitionById(
        2**partition_bits, F.shiftrightunsigned("key", 64 - partition_bits).cast("int")
    )
    serialised = materialise(map_batches(partitioned, serialise_shard, "shard binary"))
    sc = counts.sparkSession.sparkContext
    broadcasts = [
        sc.broadcast(pickle.loads(shard)) for (shard,) in serialised.toLocalIterator()
    ]
    release_staged(serialised, counts)
    return broadcasts


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct (``text``, ``label``) pairs and flag the calibration holdout in ``is_held_back``."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", _valid_utf8_text().alias("text")).join(
        broadcast_if_small(sampled), "doc_id"
    )
    with_minhash = expand_struct(
        labelled.drop("doc_id").distinct(),
        apply_text_udf(_compute_minhash_keys, "family bigint", F.col("text")),
    )
    is_holdout = F.pmod(F.xxhash64("family"), F.lit(_CALIBRATION_FOLDS)) == 0
    return with_minhash.select("text", "label", is_holdout.alias("is_held_back"))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _damped_log_ratio() -> Column:
    return F.asinh(
        F.col("log_ratio")
        * F.col("n_words")
        / (F.col("n_words") + _NEUTRAL_WORDS)
        / _RATIO_SCALE
    )


def _compute_minhash_keys(texts: pa.Array) -> Columns:
    """Return each text's minimum shingle hash. Near-duplicates usually share it, so they land in the same fold."""
    shingles = (
        gram_hashes(words, min(len(words), _MINHASH_SHINGLE_WORDS) or 1)
        for words in hash_normalised_words(texts).split()
    )
    return [
        np.array([hashes.min() if len(hashes) else 0 for hashes in shingles], np.uint64)
    ]


def _fit_logistic_regression(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float] | None:
    """Fit the slope and intercept of a logistic regression with Newton's method. An L2 penalty keeps the slope finite.

    Returns None if either class is missing or the fitted slope is not positive.
    """
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    if not n_toxic or not n_non_toxic:
        return None
    inputs = np.column_stack([ratios, np.ones_like(ratios)])
    penalty = np.diag([_SLOPE_PENALTY, 1e-9])

    def loss(coefs: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, inputs @ coefs) - labels * (inputs @ coefs))
            + coefs @ penalty @ coefs / 2
        )

    coefs = np.array([0.0, np.log((n_toxic + 1) / (n_non_toxic + 1))])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + penalty
        step = np.linalg.solve(
            hessian, inputs.T @ (counts * (probs - labels)) + penalty @ coefs
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(coefs.tolist()) if coefs[0] > 0 else None
