"""Remove all occurrences of long repeated word sequences, using suffix automata over a sharded reference.

The reference consists of the segments that may contain duplicates, sharded by anchor as in
:mod:`rentlens.llm.segments`. Executors build one automaton per shard. Each passage of a document is matched against the
automaton for its anchor, and the matched span is removed wherever the matching statistic reaches the threshold.

The automata are broadcast if the reference is small enough. The reference grows with the corpus, so for a larger one
each distinct passage is matched on the executor that builds its automaton. Both strategies give the same result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.arrays import RaggedArray, gram_hashes, split_words
from rentlens.llm.batches import Columns, apply_text_udf
from rentlens.llm.corpus import (
    join_document_results,
    select_keyed_texts,
    text_or_empty,
    expand_struct,
)
from rentlens.llm.segments import (
    MAX_SEGMENTS_PER_ANCHOR,
    CandidateSegments,
    SegmentShard,
    WindowConfig,
    covered_spans,
    find_candidates,
    map_shards,
    find_repeated_windows,
    windows_to_spans,
)
from rentlens.llm.suffix_automaton import SuffixAutomaton

# Automata for this many words take about 15 MB serialised and 120 MB of memory in a Python worker.
MAX_BROADCAST_WORDS = 300_000

_ANCHOR_WORDS = 8
_SHARD_WORDS = 8192
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at another position, even in the same document.

    Adds ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word offsets, end exclusive) and the
    ``kept`` words joined by single spaces. Words are split on ASCII whitespace and compared by 64-bit hash without
    normalisation. Duplicates are detected on the original input. The last two parameters affect memory, not results.

    Null and empty texts have no words. Duplicate rows count as one document, so they do not match each other and get
    the same result. Other columns pass through unless their names collide with the added columns, and empty input gives
    an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    config = WindowConfig(
        min_words,
        min(_ANCHOR_WORDS, min_words // 2),
        np.uint64,
        _hash_words,
        gram_hashes,
    )
    reference = find_candidates(select_keyed_texts(docs), config)
    reference_bytes = (
        reference.segments.agg(F.sum(F.octet_length("symbols"))).first()[0] or 0
    )
    if reference_bytes // 8 <= max_broadcast_words:
        result = _deduplicate_broadcast(docs, reference)
    else:
        result = _deduplicate_sharded(docs, reference, max_per_anchor)
    return result.withColumn("kept", F.col("kept").cast("string"))


def _deduplicate_broadcast(docs: DataFrame, reference: CandidateSegments) -> DataFrame:
    config = reference.windows

    def build_pickled_automaton(rows: pa.RecordBatch, shard: SegmentShard) -> Columns:
        return [
            [
                pickle.dumps(
                    dict.fromkeys(shard.anchors.tolist(), _build_automaton(shard))
                )
            ]
        ]

    pickled_shards = map_shards(
        reference.segments,
        config,
        _SHARD_WORDS,
        build_pickled_automaton,
        "automata binary",
    ).collect()
    automata_by_anchor = {
        anchor: automaton
        for (shard,) in pickled_shards
        for anchor, automaton in pickle.loads(shard).items()
    }
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata_by_anchor)

    def deduplicate_batch(texts: pa.Array) -> Columns:
        is_repeat = _flag_repeat_starts(
            _hash_words(texts), config, broadcast_automata.value
        )
        return _remove_spans(
            texts, (windows_to_spans(flags, config.size) for flags in is_repeat.split())
        )

    return expand_struct(
        docs,
        apply_text_udf(
            deduplicate_batch, _RESULT_SCHEMA, text_or_empty().cast("binary")
        ),
    )


def _flag_repeat_starts(
    words: RaggedArray, config: WindowConfig, automata: Mapping[int, SuffixAutomaton]
) -> RaggedArray:
    """Return a per-word mask of the positions where a repeated window starts."""
    is_repeat = np.zeros(len(words.values), bool)
    for segments in config.cut(words):
        for start, n_windows, anchor in zip(*(column.tolist() for column in segments)):
            if anchor in automata:
                passage = words.values[
                    start : start + n_windows + config.size - 1
                ].tolist()
                match_lengths = automata[anchor].matching_statistics(passage)[
                    config.size - 1 :
                ]
                is_repeat[start : start + n_windows] = (
                    np.array(match_lengths) >= config.size
                )
    return RaggedArray(is_repeat, words.offsets)


def _deduplicate_sharded(
    docs: DataFrame, reference: CandidateSegments, max_per_anchor: int
) -> DataFrame:
    window_size = reference.windows.size

    def flag_unique_windows(shard: SegmentShard) -> np.ndarray:
        automaton = _build_automaton(shard)
        match_lengths = []
        for passage in shard.segments.split():
            match_lengths += automaton.matching_statistics(passage.tolist())
        return np.roll(np.array(match_lengths) < window_size, 1 - window_size)

    def deduplicate_batch(
        texts: pa.Array, suspect: pa.Array, cleared: pa.Array
    ) -> Columns:
        return _remove_spans(
            texts,
            (covered_spans(*ranges, window_size) for ranges in zip(suspect, cleared)),
        )

    joined, ranges_col = join_document_results(
        docs,
        find_repeated_windows(
            reference, flag_unique_windows, _SHARD_WORDS, max_per_anchor
        ),
    )
    result = apply_text_udf(
        deduplicate_batch,
        _RESULT_SCHEMA,
        text_or_empty().cast("binary"),
        F.col(ranges_col)["suspect"],
        F.col(ranges_col)["cleared"],
    )
    return expand_struct(joined, result).drop(ranges_col)


def _build_automaton(shard: SegmentShard) -> SuffixAutomaton:
    passages = (passage.tolist() for passage in shard.segments.split())
    return SuffixAutomaton(zip(passages, (1 + shard.has_copy).tolist()))


def _hash_words(texts: pa.Array) -> RaggedArray:
    return split_words(texts).hashes


def _remove_spans(
    texts: pa.Array, spans: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    rows = []
    for text, bounds in zip(texts.to_pylist(), spans):
        words, (starts, ends) = text.split(), (offsets.tolist() for offsets in bounds)
        retained_runs = [
            words[start:end]
            for start, end in zip([0, *ends], [*starts, len(words)])
            if start < end
        ]
        deduplicated_text = b" ".join(b" ".join(run) for run in retained_runs)
        rows.append(
            (
                len(words),
                sum(ends) - sum(starts),
                list(zip(starts, ends)),
                deduplicated_text,
            )
        )
    return list(zip(*rows))
