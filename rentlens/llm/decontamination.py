"""Retrieval-based detection of benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word bigrams. Each document passage is a query: block-max WAND retrieves
all items above a threshold, and the overlap with their question and answer is then verified. Documents are never
shuffled. The index is built and broadcast in shards sized from the measured benchmark, and all shards weight terms by
benchmark-wide statistics. Each pass over the documents searches as many shards as fit in a worker's memory budget.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.arrays import (
    RaggedArray,
    gram_hashes,
    hash_normalised_words,
    lengths_to_offsets,
    find_true_runs,
)
from rentlens.llm.batches import Columns, map_chunks, apply_text_udf
from rentlens.llm.bm25_index import Bm25Index, CollectionStats
from rentlens.llm.corpus import (
    KEY,
    join_document_results,
    select_keyed_texts,
    materialise,
    text_or_empty,
    expand_struct,
)
from rentlens.runtime import measure

log = logging.getLogger(__name__)

LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"

# Limits on the item text indexed per shard and searched per pass. An index is about 18 times the size of its text.
MAX_SHARD_BYTES = 8 * 1024 * 1024
MAX_PASS_BYTES = 32 * 1024 * 1024
_TERM_WORDS = 2


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Leak detection thresholds. Case and punctuation are ignored, and in unspaced scripts each character is a word.

    Passages have ``passage_words`` words and overlap by half. An item is retrieved if a passage reaches the fraction
    ``min_score`` of an item part's BM25 self-score, or the score of that part's lowest-scoring run of ``quote_words``
    words, so no such quote is missed. An item's words are matched where it shares an n-gram of ``gram_words`` words
    with the document. The item has leaked if at least ``min_overlap`` of its question, its answer or both combined is
    matched and the match covers ``min_words`` words or the whole item; or if ``quote_words`` consecutive words are
    matched. Items shorter than one n-gram never match.
    """

    passage_words: int = 128
    min_score: float = 0.2
    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    quote_words: int = 13

    def __post_init__(self) -> None:
        if (
            not _TERM_WORDS <= self.gram_words <= self.passage_words // 2
            or self.min_score <= 0
        ):
            raise ValueError(
                "gram_words must lie between 2 and half a passage, and min_score must be positive"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    max_shard_bytes: int = MAX_SHARD_BYTES,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Add ``leaks``, a sorted array of leaked items with retrieval scores and overlaps, and a ``contaminated`` flag.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``, all nullable. A part with no words has a
    null overlap, and duplicate items count once. No leaks are reported for null or empty texts, or if ``items`` is
    empty. Rows are evaluated independently, so duplicate rows get the same result. Other columns pass through unless
    their names collide with the added ones, and empty input produces an empty result.

    ``max_shard_bytes`` and ``max_pass_bytes`` affect memory use and the number of passes, not results. Logs a warning
    with the number of items that are too short to search for.
    """
    text_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("question", "answer")
    ]
    benchmark = measure(
        items.select(F.col("item_id").cast("bigint"), *text_cols).distinct()
    )
    n_shards = max(math.ceil(benchmark.n_bytes / max_shard_bytes), 1)
    shards_per_pass = max(max_pass_bytes // max_shard_bytes, 1)
    shards = map(
        docs.sparkSession.sparkContext.broadcast,
        _build_shard_indexes(benchmark.frame, n_shards, config),
    )

    if n_shards <= shards_per_pass:
        result = expand_struct(docs, _search_shards(list(shards)))
    else:
        pass_results = []
        while pass_shards := list(islice(shards, shards_per_pass)):
            with_leaks = expand_struct(
                select_keyed_texts(docs), _search_shards(pass_shards)
            )
            pass_results.append(
                materialise(with_leaks.select(*KEY, F.explode("leaks").alias("leak")))
            )
            for shard in pass_shards:
                shard.destroy()
        leaks_by_doc = (
            reduce(DataFrame.union, pass_results)
            .groupBy(*KEY)
            .agg(F.collect_set("leak").alias("leaks"))
        )
        joined, name = join_document_results(docs, materialise(leaks_by_doc))
        result = joined.withColumn(
            "leaks", F.coalesce(F.col(name)["leaks"], F.array().cast(LEAKS_SCHEMA))
        ).drop(name)
    return result.withColumns(
        {
            "leaks": F.sort_array(F.array_distinct("leaks")),
            "contaminated": F.size("leaks") > 0,
        }
    )


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer is the last sentence, if there is more than one."""
    question_pattern = r"(?s)\A(.*[.?!:]\s+)\S"
    question = F.coalesce(
        F.nullif(F.regexp_extract("text", question_pattern, 1), F.lit("")), "text"
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr("text", F.length(question) + 1).alias("answer"),
    )


def _build_shard_indexes(
    items: DataFrame, n_shards: int, config: LeakDetectionConfig
) -> Iterator[_ItemIndex]:
    """Lazily build one index per shard. With multiple shards, global term statistics are computed in Spark."""
    sharded = items.withColumn(
        "shard", F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))
    )
    n_too_short = 0
    collection_stats = (
        _compute_collection_stats(sharded, n_shards, config) if n_shards > 1 else [None]
    )
    for shard, collection in enumerate(collection_stats):
        shard_items = _ItemEntries(
            sharded.filter(F.col("shard") == shard).toArrow(), config
        )
        n_too_short += len(shard_items.ids) - len(set(shard_items.entry_items))
        yield _ItemIndex(shard_items, config, collection)
    if n_too_short:
        log.warning(
            "%d benchmark items have fewer than %d words and are not searched",
            n_too_short,
            config.gram_words,
        )


def _compute_collection_stats(
    sharded: DataFrame, n_shards: int, config: LeakDetectionConfig
) -> Iterator[CollectionStats]:
    def extract_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        items = _ItemEntries(pa.table(batch), config)
        terms = pa.LargeListArray.from_arrays(
            items.entries.offsets, items.entries.values.view(np.int64)
        )
        yield batch["shard"].to_numpy()[items.entry_items], terms

    entries = materialise(
        map_chunks(
            sharded, extract_terms, "shard bigint, terms array<bigint>", "question"
        )
    )
    n_entries, n_terms = entries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("terms")))
    ).first()
    postings = entries.select(
        "shard", F.explode(F.array_distinct("terms")).alias("term")
    )
    terms = materialise(
        postings.groupBy("term").agg(
            F.count("*").alias("n"), F.collect_set("shard").alias("shards")
        )
    )
    for shard in range(n_shards):
        hashes, doc_freqs = (
            terms.filter(F.array_contains("shards", shard))
            .select("term", "n")
            .toArrow()
            .columns
        )
        yield CollectionStats(
            n_entries,
            n_terms,
            doc_freqs.to_numpy()[np.argsort(hashes.to_numpy().view(np.uint64))],
        )


def _search_shards(shards: Sequence[Broadcast[_ItemIndex]]) -> Column:
    def search(texts: pa.Array) -> Columns:
        words = hash_normalised_words(texts)
        return [
            [
                sum(shard_leaks, [])
                for shard_leaks in zip(*(shard.value.leaks(words) for shard in shards))
            ]
        ]

    return apply_text_udf(
        search, f"leaks {LEAKS_SCHEMA}", F.make_valid_utf8(text_or_empty())
    )


class _ItemEntries:
    """Benchmark items and their index entries.

    Long parts are split into chunks of at most half a passage, so each chunk fits within one passage. Chunks overlap
    enough that every quote is contained in a chunk, or covers a whole chunk if it is longer.
    """

    def __init__(self, items: pa.Table, config: LeakDetectionConfig) -> None:
        self._rules = config
        self.ids = items["item_id"].to_pylist()
        questions, answers = (
            hash_normalised_words(items[name].combine_chunks())
            for name in ("question", "answer")
        )
        self.words = [
            np.concatenate(parts) for parts in zip(questions.split(), answers.split())
        ]
        self.question_words = questions.lengths.tolist()
        chunk_size = config.passage_words // 2
        self.quote_terms = min(
            max(config.quote_words, config.gram_words) - _TERM_WORDS + 1, chunk_size
        )
        entries, self.entry_items = [], []
        for item_idx, words in enumerate(self.words):
            for start, end in self.telling_parts(item_idx):
                chunks = _split_with_overlap(
                    gram_hashes(words[start:end], _TERM_WORDS),
                    chunk_size,
                    self.quote_terms - 1,
                )
                entries += chunks
                self.entry_items += [item_idx] * len(chunks)
        offsets = lengths_to_offsets(
            np.array([len(entry) for entry in entries], np.int64)
        )
        self.entries = RaggedArray(
            np.concatenate([np.zeros(0, np.uint64), *entries]), offsets
        )

    def telling_parts(self, item_idx: int) -> list[tuple[int, int]]:
        """Return the word ranges of the question, the answer and the whole item that meet the minimum length."""
        answer_start = self.question_words[item_idx]
        end = len(self.words[item_idx])
        min_len = max(min(self._rules.min_words, end), self._rules.gram_words)
        return [
            part
            for part in sorted({(0, answer_start), (answer_start, end), (0, end)})
            if part[1] - part[0] >= min_len
        ]


class _ItemIndex:
    """A searchable BM25 index over one shard of benchmark items."""

    def __init__(
        self,
        items: _ItemEntries,
        config: LeakDetectionConfig,
        collection: CollectionStats | None,
    ) -> None:
        self._rules, self._items = config, items
        quote_options = {"run_terms": items.quote_terms, "run_score": config.min_score}
        self._index = Bm25Index(items.entries, collection=collection, **quote_options)

    def leaks(self, words: RaggedArray) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        leaks: list[list[tuple]] = [[] for _ in words.lengths]
        for text_idx, scores in self._retrieve(words).items():
            text_words = words.values[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            text_ngrams = set(gram_hashes(text_words, self._rules.gram_words).tolist())
            for item_idx, score in scores.items():
                if overlaps := self._verify(item_idx, text_ngrams):
                    leaks[text_idx].append(
                        (
                            self._items.ids[item_idx],
                            min(round(score, 9), 1.0),
                            *overlaps,
                        )
                    )
        return leaks

    def _retrieve(self, words: RaggedArray) -> dict[int, dict[int, float]]:
        """Return the best score per retrieved item for each text that has hits."""
        stride = self._rules.passage_words // 2
        terms = self._index.term_numbers(gram_hashes(words.values, _TERM_WORDS))
        positions = np.flatnonzero(
            (terms >= 0) & words.window_starts(_TERM_WORDS)[: len(terms)]
        )
        text_indexes = words.offsets.searchsorted(positions, "right") - 1
        passage_offsets = lengths_to_offsets(words.lengths // stride + 1)
        later_passages = (
            passage_offsets[text_indexes]
            + (positions - words.offsets[text_indexes]) // stride
        )
        passages = np.concatenate(
            [
                np.maximum(later_passages - 1, passage_offsets[text_indexes]),
                later_passages,
            ]
        )
        best_scores: dict[int, dict[int, float]] = {}
        for passage, entry, score in self._index.search(
            passages, np.tile(terms[positions], 2), self._rules.min_score
        ):
            scores = best_scores.setdefault(
                int(passage_offsets.searchsorted(passage, "right")) - 1, {}
            )
            item_idx = self._items.entry_items[entry]
            scores[item_idx] = max(score, scores.get(item_idx, 0.0))
        return best_scores

    def _verify(
        self, item_idx: int, text_ngrams: set[int]
    ) -> tuple[float | None, ...] | None:
        """Return the question and answer overlap ratios if the item meets the leak thresholds, otherwise None."""
        config = self._rules
        words = self._items.words[item_idx]
        ngram_matches = [
            ngram in text_ngrams
            for ngram in gram_hashes(words, config.gram_words).tolist()
        ]
        match_mask = np.convolve(ngram_matches, np.ones(config.gram_words)) > 0
        min_matches, (starts, ends) = min(config.min_words, len(words)), find_true_runs(
            match_mask
        )
        part_masks = [
            match_mask[start:end] for start, end in self._items.telling_parts(item_idx)
        ]
        has_leaked_part = any(
            mask.sum() >= max(min_matches, config.min_overlap * len(mask))
            for mask in part_masks
        )
        if not has_leaked_part and not (ends - starts >= config.quote_words).any():
            return None
        question_answer_masks = np.split(
            match_mask, [self._items.question_words[item_idx]]
        )
        return tuple(
            float(mask.mean()) if len(mask) else None for mask in question_answer_masks
        )


def _split_with_overlap(terms: np.ndarray, size: int, overlap: int) -> list[np.ndarray]:
    """Split ``terms`` into the fewest evenly sized chunks of at most ``size`` terms, overlapping by ``overlap``."""
    span = len(terms) - overlap
    n_chunks = max(math.ceil(span / (size - overlap)), 1)
    return [
        terms[span * i // n_chunks : span * (i + 1) // n_chunks + overlap]
        for i in range(n_chunks)
    ]
