"""Exact substring deduplication using suffix arrays built over small shards.

:mod:`rentlens.llm.segments` routes identical substrings to the same shard. Within a shard, interval expansion on the
Burrows-Wheeler transform finds adjacent suffixes whose longest common prefix (LCP) is below the minimum length. The
suffixes between two such boundaries are occurrences of the same substring, and only the first occurrence is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm import burrows_wheeler
from rentlens.llm.arrays import RaggedArray, sliding_uint64_windows, gram_hashes, mix
from rentlens.llm.batches import Columns, apply_text_udf
from rentlens.llm.corpus import (
    join_document_results,
    select_keyed_texts,
    text_or_empty,
    expand_struct,
)
from rentlens.llm.segments import (
    MAX_SEGMENTS_PER_ANCHOR,
    SegmentShard,
    WindowConfig,
    covered_spans,
    find_candidates,
    find_repeated_windows,
)

_ANCHOR_BYTES = 32
_SHARD_BYTES = 60_000
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end exclusive) and the ``kept`` bytes. ``kept`` is
    binary because a span can end inside a character. Texts are compared as UTF-8, matches never cross documents, and
    duplicates are detected on the original input. Occurrences may overlap and are ordered by document id, then by start
    offset. Different texts with the same id are ordered by hash. ``max_per_anchor`` affects memory, not results.

    Null and empty texts have zero bytes. Duplicate rows are treated as one document and get the same result. Other
    columns pass through unless they share a name with an output column. Empty input gives an empty result.
    """
    segment_capacity = (burrows_wheeler.MAX_BYTES - _SHARD_BYTES) // max(
        2 * min_bytes, 1
    )
    if min_bytes < 2 or segment_capacity < 1:
        raise ValueError("min_bytes must lie between 2 and a million")
    window_config = WindowConfig(
        min_bytes,
        min(_ANCHOR_BYTES, min_bytes // 2),
        np.uint8,
        RaggedArray.of,
        _hash_byte_ngrams,
    )
    candidates = find_candidates(select_keyed_texts(docs), window_config)
    repeated_windows = find_repeated_windows(
        candidates,
        lambda shard: flag_first_occurrences(shard, min_bytes),
        _SHARD_BYTES,
        min(max_per_anchor, segment_capacity),
    )

    def remove_spans(texts: pa.Array, suspect: pa.Array, cleared: pa.Array) -> Columns:
        rows = []
        for text, *window_flags in zip(texts.to_pylist(), suspect, cleared):
            starts, ends = (
                bounds.tolist() for bounds in covered_spans(*window_flags, min_bytes)
            )
            kept_bytes = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
            rows.append(
                (
                    len(text),
                    len(text) - len(kept_bytes),
                    list(zip(starts, ends)),
                    kept_bytes,
                )
            )
        return list(zip(*rows))

    joined, flags_col = join_document_results(docs, repeated_windows)
    result = apply_text_udf(
        remove_spans,
        _RESULT_SCHEMA,
        text_or_empty().cast("binary"),
        F.col(flags_col)["suspect"],
        F.col(flags_col)["cleared"],
    )
    return expand_struct(joined, result).drop(flags_col)


def flag_first_occurrences(shard: SegmentShard, size: int) -> np.ndarray:
    """Return a boolean mask of the shard offsets where a substring of ``size`` bytes first occurs."""
    data = shard.segments.values
    suffix_array, bwt = burrows_wheeler.transform(data, size)
    group_starts = np.flatnonzero(burrows_wheeler.compute_capped_lcp(bwt, size) < size)
    fits_in_segment = np.append(shard.segments.window_starts(size), False)
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(fits_in_segment[suffix_array], suffix_array, len(data)),
            group_starts,
        )
    ] = True
    return is_first[:-1]


def _hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` bytes in 8-byte chunks. The last chunk may overlap the previous one."""
    if size < 8:
        return gram_hashes(mix(data.astype(np.uint64)), size)
    chunk_hashes = mix(sliding_uint64_windows(data)[: len(data) - 7].copy())
    prefix_hashes = gram_hashes(chunk_hashes, size // 8, step=8)
    return (
        mix(prefix_hashes[: len(data) - size + 1]) + chunk_hashes[size - 8 :]
        if size % 8
        else prefix_hashes
    )
