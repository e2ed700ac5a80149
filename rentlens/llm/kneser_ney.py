"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

Each class has its own count n(x, y) of an event y in context x. All levels use the same formula:

    P(y | x)      = (n(x, y) - D * d(x, y) + D * d(x) * shared(y | x)) / n(x)
    shared(y | x) = (m(x, y) - D * d(x, y) + D * d(x) * lower(y)) / m(x)

D is the discount, and d(x, y) is 1 where that equation's count is positive; n(x), m(x) and d(x) are sums over y. An
equation with no counts for x backs off to its last factor. As usual in Kneser-Ney, backoff counts are type counts:
m(x, y) is the number of classes containing the event. An event seen in only one class therefore still gets a
reasonable probability in the other.

- For a word given the previous word, n is the bigram's document frequency in the class. Low bigram counts are mostly
  noise, so here d(x, y) is n capped at 3, as in modified Kneser-Ney (Chen and Goodman, 1998). ``lower`` is the
  continuation probability P(stem) * P(word | stem). A stem is a byte prefix of a word, so inflections share evidence.
- For a word given its stem, and for a stem, n counts the class's distinct bigrams ending in it. ``lower`` assigns all
  its mass to the out-of-vocabulary word or stem.

Counts are not pruned. Words and bigrams are keyed by 64-bit hashes. Keys dominate the table size, so one table stores
the counts for several fits, such as one on all examples and one on a subset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.arrays import (
    WORD_SEPARATORS,
    RaggedArray,
    hash_spans,
    mix,
    normalise_texts,
    split_words,
)
from rentlens.llm.batches import Columns, map_chunks
from rentlens.llm.corpus import materialise
from rentlens.runtime import release_staged

_BIGRAM_COLUMNS = ("previous", "word", "stem")

# Count table columns for each key and fit. Event rows populate only the first two.
_COUNT_COLUMNS = ("n_0", "n_1", "d_0", "d_1", "m", "d_shared")
_BIGRAM_DISCOUNTS = 3

_NO_CONTEXT, _START_OF_TEXT = 0, 1


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters: the ``discount`` for all levels, the stem length and the class 1 mixture weight.

    Most words in a toxic text are neutral, so each word is modelled as drawn from the class 1 model with probability
    ``own_weight``, and from the class 0 model otherwise. With a weight of 1, sampling noise between the classes on
    neutral words outweighs the few informative words.
    """

    discount: float = 0.75
    stem_bytes: int = 5
    own_weight: float = 0.005

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1 and 0 < self.own_weight <= 1 and self.stem_bytes > 0
        ):
            raise ValueError(
                "discount must lie between 0 and 1, own_weight above 0 and up to 1, stem_bytes above 0"
            )


class Tokens(NamedTuple):
    """Parallel arrays holding each token's text index and the hashes of its previous word, word and stem."""

    owners: np.ndarray
    previous: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stem_bytes: int) -> Tokens:
        """Tokenise valid UTF-8 texts, ignoring case and punctuation."""
        normalised = normalise_texts(texts)
        words, starts, ends = split_words(normalised, WORD_SEPARATORS)
        stems = mix(
            ~hash_spans(
                RaggedArray.of(normalised).values,
                starts,
                np.minimum(ends, starts + stem_bytes),
            )
        )
        previous = np.roll(
            np.where(
                words.window_starts(2), mix(words.values), np.uint64(_START_OF_TEXT)
            ),
            1,
        )
        return cls(
            words.owners(),
            *(keys.view(np.int64) for keys in (previous, words.values, stems)),
        )

    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the context and event keys for the stem, word and bigram levels."""
        return [
            (np.full_like(self.stems, _NO_CONTEXT), self.stems),
            (~self.stems, self.words),
            (self.previous, self.previous ^ self.words),
        ]


class CountShard(NamedTuple):
    """Sorted keys with dictionary-encoded counts. Few count rows are distinct, so each key takes about ten bytes."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> CountShard:
        """Build a shard from rows of the count table."""
        rows = entries.sort_by("key").to_pandas()
        keys = rows.pop("key").to_numpy()
        codes = rows.groupby(list(rows)).ngroup().to_numpy()
        counts = np.zeros((codes.max(initial=0) + 1, len(rows.columns)))
        counts[codes] = rows
        return cls(keys, codes.astype(np.min_scalar_type(len(counts))), counts)


@dataclass(frozen=True)
class ClassModels:
    """The two class models for one ``fit``. Keys are unique across shards."""

    shards: Sequence[CountShard]
    smoothing: SmoothingConfig
    fit: int = 0

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each word's continuation probability and P(word | previous word), by n-gram order and class."""
        key_indices, keys = pd.factorize(np.ravel(tokens.levels()), sort=True)
        counts, (stems, words, bigrams) = self._look_up(keys), key_indices.reshape(
            3, 2, len(tokens.words)
        )
        continuation = self._level(counts, stems) * self._level(counts, words)
        return np.array(
            [
                continuation,
                self._level(counts, bigrams, continuation, _BIGRAM_DISCOUNTS),
            ]
        )

    def log_ratios(self, texts: pa.Array) -> Columns:
        """Return each text's per-word log-likelihood ratio of class 1 to class 0, and its word count.

        The ratio is averaged over both n-gram orders. With bigrams alone, a single shared bigram count would make even
        an obvious insult look neutral in that context.
        """
        tokens = Tokens.of(texts, self.smoothing.stem_bytes)
        weight = self.smoothing.own_weight
        probs_0, probs_1 = self.probabilities(tokens).swapaxes(0, 1)
        totals = np.bincount(
            tokens.owners,
            np.log(1 - weight + weight * probs_1 / probs_0).mean(axis=0),
            len(texts),
        )
        n_words = np.bincount(tokens.owners, minlength=len(texts))
        return totals / np.maximum(n_words, 1), n_words

    def _level(
        self,
        counts: np.ndarray,
        key_indices: np.ndarray,
        lower: np.ndarray | None = None,
        max_discounts: int = 1,
    ) -> np.ndarray:
        contexts, events = key_indices
        n = counts[:2].take(events, axis=1)
        sums = counts.take(contexts, axis=1)
        m = (n > 0).sum(axis=0)
        shared = self._interpolated(
            m, m > 0, sums[4], sums[5], m == 0 if lower is None else lower
        )
        return self._interpolated(
            n, np.minimum(n, max_discounts), sums[:2], sums[2:4], shared
        )

    def _interpolated(
        self,
        n: np.ndarray,
        d: np.ndarray,
        n_total: np.ndarray,
        d_total: np.ndarray,
        lower: np.ndarray,
    ) -> np.ndarray:
        mass = n + self.smoothing.discount * (d_total * lower - d)
        return np.where(n_total > 0, mass / np.maximum(n_total, 1), lower)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of counts per key. ``keys`` must be sorted in ascending order."""
        counts = np.zeros((len(_COUNT_COLUMNS), len(keys)))
        offset = self.fit * len(_COUNT_COLUMNS)
        for shard in (shard for shard in self.shards if len(shard.keys)):
            start = keys.searchsorted(shard.keys[0])
            end = keys.searchsorted(shard.keys[-1], "right")
            indices = shard.keys.searchsorted(keys[start:end])
            hits = np.flatnonzero(shard.keys[indices] == keys[start:end])
            counts[:, start + hits] = shard.counts[
                shard.codes[indices[hits]], offset : offset + len(_COUNT_COLUMNS)
            ].T
        return counts


def extract_bigrams(examples: DataFrame, stem_bytes: int) -> DataFrame:
    """Return ``previous``, ``word`` and ``stem`` for each distinct bigram per ``text``, plus the other input columns."""
    passthrough_schema = examples.drop("text").schema

    def extract_distinct_bigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_indices, previous, words, stems = Tokens.of(batch["text"], stem_bytes)
        idx = np.unique(
            previous ^ words ^ mix(text_indices.view(np.uint64)).view(np.int64),
            return_index=True,
        )[1]
        yield previous[idx], words[idx], stems[idx], *batch.select(
            passthrough_schema.names
        ).take(text_indices[idx]).columns

    return map_chunks(
        examples,
        extract_distinct_bigrams,
        f"previous bigint, word bigint, stem bigint, {passthrough_schema.toDDL()}",
    )


def build_count_table(occurrences: DataFrame, fits: Sequence[Column]) -> DataFrame:
    """Build and materialise a table of per-fit counts for every event and context ``key``.

    ``occurrences`` is the output of :func:`extract_bigrams` with a ``label`` of 0 or 1. Each fit is a predicate on it.
    """
    fit_columns = [
        {count: f"{count}_{fit}" for count in _COUNT_COLUMNS}
        for fit in range(len(fits))
    ]
    class_filters = {
        cols[f"n_{c}"]: in_fit & (F.col("label") == c)
        for cols, in_fit in zip(fit_columns, fits)
        for c in (0, 1)
    }
    bigrams = materialise(
        occurrences.groupBy(*_BIGRAM_COLUMNS).agg(
            *(F.count_if(condition).alias(n) for n, condition in class_filters.items())
        )
    )
    words = materialise(
        bigrams.groupBy("word", "stem").agg(
            *(F.count_if(F.col(n) > 0).alias(n) for n in class_filters)
        )
    )
    stems = words.groupBy("stem").agg(*(F.sum(n).alias(n) for n in class_filters))

    def aggregate_level(
        events: DataFrame,
        context_key: Column,
        event_key: Column,
        max_discounts: int = 1,
    ) -> DataFrame:
        event_columns, context_aggs = [], []
        for cols in fit_columns:
            n_0, n_1 = F.col(cols["n_0"]), F.col(cols["n_1"])
            discounts = (F.sum(F.least(n, F.lit(max_discounts))) for n in (n_0, n_1))
            shared = F.count_if(n_0 > 0) + F.count_if(n_1 > 0), F.count_if(
                n_0 + n_1 > 0
            )
            totals = F.sum(n_0), F.sum(n_1), *discounts, *shared
            context_aggs += [
                total.alias(name) for total, name in zip(totals, cols.values())
            ]
            event_columns += [n_0, n_1, *[F.lit(0)] * (len(_COUNT_COLUMNS) - 2)]
        contexts = events.groupBy(context_key.cast("bigint").alias("key")).agg(
            *context_aggs
        )
        return contexts.union(events.select(event_key, *event_columns))

    previous, word, stem = map(F.col, _BIGRAM_COLUMNS)
    lower_levels = aggregate_level(stems, F.lit(_NO_CONTEXT), stem).union(
        aggregate_level(words, F.bitwise_not(stem), word)
    )
    count_table = materialise(
        lower_levels.union(
            aggregate_level(
                bigrams, previous, previous.bitwiseXOR(word), _BIGRAM_DISCOUNTS
            )
        )
    )
    release_staged(bigrams, words)
    return count_table
