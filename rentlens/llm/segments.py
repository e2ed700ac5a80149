"""Partition a corpus into small shards so that identical symbol windows always land in the same shard.

A window's anchor is its minimizer: the smallest hash among its k-grams. It depends only on the window's content, so
identical windows have the same anchor, and adjacent windows usually do too. A segment is a run of consecutive windows
that share one occurrence of an anchor. Every window belongs to exactly one segment, and only segments whose anchor
occurs more than once can contain a duplicate. Unique text therefore shuffles only a few hashes, and identical segments
are deduplicated before they are sent to their shard.

A hot anchor with many distinct segments would skew its shard. Those segments are re-split into single windows, each
anchored by the hash of its full content, so that distinct windows no longer share a partition key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.arrays import (
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    find_true_runs,
)
from rentlens.llm.batches import (
    Columns,
    map_batches,
    map_chunks,
    align_batches_to_groups,
)
from rentlens.llm.corpus import KEY, materialise
from rentlens.runtime import broadcast_if_small, measure

MAX_SEGMENTS_PER_ANCHOR = 2048

_LOCATION_SCHEMA = "doc_order bigint, text_hash bigint, start int"
_WINDOWS_PER_STEP = 2**19
_SEGMENTS_PER_STEP = 2**14
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for sliding windows of ``size`` symbols, anchored by k-grams of length ``anchor_size``.

    ``encode`` converts texts to symbols of ``dtype``, and ``hash_grams`` hashes each k-gram of those symbols.
    """

    size: int
    anchor_size: int
    dtype: type
    encode: Callable[[pa.Array], RaggedArray]
    hash_grams: Callable[[np.ndarray, int], np.ndarray]

    def cut(
        self, symbols: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of segments as start offsets into ``symbols.values``, window counts and anchors."""
        is_window_start = symbols.window_starts(self.size)
        for chunk_start in range(
            0, len(is_window_start) - self.size + 1, _WINDOWS_PER_STEP
        ):
            hashes = self.hash_grams(
                symbols.values[
                    chunk_start : chunk_start + _WINDOWS_PER_STEP + self.size - 1
                ],
                self.anchor_size,
            )
            anchor_indices = _sliding_argmin(hashes, self.size - self.anchor_size + 1)
            bounds = find_run_bounds(
                anchor_indices,
                is_window_start[chunk_start : chunk_start + len(anchor_indices)],
            )
            valid_runs = np.flatnonzero(is_window_start[chunk_start + bounds[:-1]])
            for offset in range(0, len(valid_runs), _SEGMENTS_PER_STEP):
                runs = valid_runs[offset : offset + _SEGMENTS_PER_STEP]
                yield chunk_start + bounds[runs], bounds[runs + 1] - bounds[
                    runs
                ], hashes[anchor_indices[bounds[runs]]]


class SegmentShard(NamedTuple):
    """Distinct segments, sorted by anchor and then by first occurrence, with a flag for those that have duplicates."""

    segments: RaggedArray
    anchors: np.ndarray
    has_copy: np.ndarray


class CandidateSegments(NamedTuple):
    """Segments that may contain a duplicate: all occurrences (``places``) and distinct ``segments`` with symbols."""

    windows: WindowConfig
    places: DataFrame
    segments: DataFrame


def find_candidates(texts: DataFrame, config: WindowConfig) -> CandidateSegments:
    """Find the candidate segments in a DataFrame of keyed texts."""
    fragments = texts.select(
        *KEY, F.lit(0).alias("start"), F.lit(False).alias("has_copy"), "text"
    )
    return _build_candidates(fragments, config)


def find_repeated_windows(
    candidates: CandidateSegments,
    flag_cleared: Callable[[SegmentShard], np.ndarray],
    symbols_per_shard: int,
    max_per_anchor: int,
) -> DataFrame:
    """Return the ``suspect`` window ranges and their ``cleared`` subset for each document with candidates.

    ``flag_cleared`` takes a shard of about ``symbols_per_shard`` symbols and returns a per-symbol mask: whether to keep
    the window starting there in its segment's first occurrence. Decode the result with :func:`covered_spans`.
    """
    config, occurrences, segments = candidates
    hot_anchors = measure(
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_per_anchor)
        .select("anchor")
    )
    if hot_anchors.n_rows:
        resplit_config = replace(
            config,
            anchor_size=config.size,
            encode=lambda encoded: RaggedArray.of(encoded, config.dtype),
        )
        hot_segments = materialise(
            segments.join(hot_anchors.join_side(), "anchor", "semi").repartition(
                *KEY, "start"
            )
        )
        resplit = _build_candidates(
            hot_segments.drop("anchor").withColumnRenamed("symbols", "text"),
            resplit_config,
        )
        segments = segments.join(hot_anchors.join_side(), "anchor", "anti").unionByName(
            resplit.segments
        )
        # Only the first occurrence of each hot segment is re-split. Later occurrences are left unchanged.
        first_occurrences = broadcast_if_small(hot_segments.select(*KEY, "start"))
        occurrences = occurrences.join(
            first_occurrences, first_occurrences.columns, "anti"
        ).unionByName(resplit.places)

    def find_cleared_ranges(rows: pa.RecordBatch, shard: SegmentShard) -> Columns:
        starts, ends = find_true_runs(
            flag_cleared(shard) & shard.segments.window_starts(config.size)
        )
        row_indices, positions = _locate(rows, shard.segments, starts)
        return (
            *(rows[key_col].take(row_indices) for key_col in KEY),
            positions,
            ends - starts,
            np.ones(len(starts), bool),
        )

    schema = f"{_LOCATION_SCHEMA}, n_windows int, is_cleared boolean"
    suspect_ranges = occurrences.select(
        *KEY, "start", "n_windows", F.lit(False).alias("is_cleared")
    )
    all_ranges = suspect_ranges.unionByName(
        map_shards(segments, config, symbols_per_shard, find_cleared_ranges, schema)
    )
    packed_range = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("n_windows")
    is_cleared = F.col("is_cleared")
    suspect = F.collect_set(F.when(~is_cleared, packed_range))
    cleared = F.collect_set(F.when(is_cleared, packed_range))
    return materialise(
        all_ranges.groupBy(*KEY).agg(suspect.alias("suspect"), cleared.alias("cleared"))
    )


def covered_spans(
    suspect: pa.ListScalar, cleared: pa.ListScalar, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal spans covered by a document's suspect, non-cleared windows."""
    if not suspect.is_valid:
        return windows_to_spans(np.zeros(0, bool), window_size)
    suspect_starts, cleared_starts = (
        concat_ranges(*np.divmod(ranges.values.to_numpy(), 2**32))
        for ranges in (suspect, cleared)
    )
    is_repeat = np.zeros(suspect_starts.max() + 1, bool)
    is_repeat[suspect_starts] = True
    is_repeat[cleared_starts] = False
    return windows_to_spans(is_repeat, window_size)


def windows_to_spans(
    is_window_start: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the windows starting at the flagged positions into maximal spans, and return their starts and ends."""
    starts, run_ends = find_true_runs(is_window_start)
    ends = run_ends + window_size - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def map_shards(
    segments: DataFrame,
    config: WindowConfig,
    symbols_per_shard: int,
    shard_func: Callable[[pa.RecordBatch, SegmentShard], Columns],
    schema: str,
) -> DataFrame:
    """Group segments into shards, never splitting an anchor across shards, and apply ``shard_func`` to each."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(batches, ["anchor"]):
            offsets = RaggedArray.of(batch["symbols"], config.dtype).offsets
            shard_bounds = bounds[
                find_run_bounds(offsets[bounds[:-1]] // symbols_per_shard)
            ].tolist()
            for start, end in zip(shard_bounds, shard_bounds[1:]):
                rows = batch[start:end]
                anchors = rows["anchor"].to_numpy().view(np.uint64)
                has_copy = np.asarray(rows["has_copy"])
                yield shard_func(
                    rows,
                    SegmentShard(
                        RaggedArray.of(rows["symbols"], config.dtype), anchors, has_copy
                    ),
                )

    by_anchor = segments.repartition("anchor").sortWithinPartitions(
        "anchor", *KEY, "start"
    )
    return map_batches(by_anchor, process_partition, schema)


def _build_candidates(fragments: DataFrame, config: WindowConfig) -> CandidateSegments:
    """Build candidate segments from document fragments.

    Each fragment's ``text`` begins at symbol offset ``start`` in its document. ``has_copy`` flags known duplicates.
    """
    anchors = map_chunks(
        fragments.select("text"),
        lambda rows: _extract_anchors(rows, config),
        "anchor bigint",
    )
    repeated_anchors = materialise(
        anchors.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    schema = f"{_LOCATION_SCHEMA}, n_windows int, origin int, has_copy boolean, anchor bigint, digest bigint"
    all_occurrences = map_chunks(fragments, lambda rows: _places(rows, config), schema)
    flagged = all_occurrences.join(
        repeated_anchors.withColumn("recurs", F.lit(True)), "anchor", "left"
    )
    occurrences = materialise(
        flagged.filter(F.col("recurs") | F.col("has_copy")).drop("recurs")
    )

    location = F.struct(*KEY, "start", "n_windows", "origin")
    has_copy = F.bool_or("has_copy") | (F.min(location) != F.max(location))
    first_occurrences = (
        occurrences.groupBy("anchor", "digest")
        .agg(F.min(location).alias("first"), has_copy.alias("has_copy"))
        .groupBy(
            *(f"first.{key_col}" for key_col in KEY),
            F.col("first.origin").alias("start"),
        )
        .agg(
            F.collect_list(
                F.struct("first.start", "first.n_windows", "has_copy", "anchor")
            ).alias("wanted")
        )
    )
    sources = (
        fragments.drop("has_copy")
        .dropDuplicates([*KEY, "start"])
        .join(materialise(first_occurrences), [*KEY, "start"])
    )
    schema = f"{_LOCATION_SCHEMA}, has_copy boolean, anchor bigint, symbols binary"
    return CandidateSegments(
        config,
        occurrences,
        materialise(
            map_chunks(sources, lambda rows: _extract_segments(rows, config), schema)
        ),
    )


def _extract_anchors(rows: pa.RecordBatch, config: WindowConfig) -> Iterator[Columns]:
    return ([anchors] for _, _, anchors in config.cut(config.encode(rows["text"])))


def _places(rows: pa.RecordBatch, config: WindowConfig) -> Iterator[Columns]:
    symbols = config.encode(rows["text"])
    for starts, n_windows, anchors in config.cut(symbols):
        row_indices, positions = _locate(rows, symbols, starts)
        metadata = rows.drop_columns(["text"]).take(row_indices)
        digests = hash_spans(
            symbols.values, starts, starts + n_windows + config.size - 1
        )
        yield *(metadata[key_col] for key_col in KEY), positions, n_windows, metadata[
            "start"
        ], metadata["has_copy"], anchors, digests


def _extract_segments(rows: pa.RecordBatch, config: WindowConfig) -> Iterator[Columns]:
    symbols = config.encode(rows["text"])
    segment_specs = rows["wanted"].flatten()
    all_row_indices = np.repeat(np.arange(len(rows)), rows["wanted"].value_lengths())
    shifts = symbols.offsets[:-1] - rows["start"].to_numpy()
    for offset in range(0, len(segment_specs), _SEGMENTS_PER_STEP):
        row_indices = all_row_indices[offset : offset + _SEGMENTS_PER_STEP]
        starts, n_windows, has_copy, anchors = segment_specs[
            offset : offset + _SEGMENTS_PER_STEP
        ].flatten()
        lengths = n_windows.to_numpy() + config.size - 1
        content = RaggedArray(
            symbols.values[
                concat_ranges(starts.to_numpy() + shifts[row_indices], lengths)
            ],
            lengths_to_offsets(lengths),
        )
        yield *(
            rows[key_col].take(row_indices) for key_col in KEY
        ), starts, has_copy, anchors, content.to_binary()


def _locate(
    rows: pa.RecordBatch, symbols: RaggedArray, flat_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map indices into the flattened symbols to row indices and positions within each row's document."""
    row_indices = np.searchsorted(symbols.offsets, flat_indices, "right") - 1
    return (
        row_indices,
        flat_indices
        - symbols.offsets[row_indices]
        + rows["start"].to_numpy()[row_indices],
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return minima.astype(np.uint32)
