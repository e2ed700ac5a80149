"""Near-duplicate detection with SimHash, using an exact Hamming self-join on 64-bit fingerprints.

1. Fingerprint each text in a single pass. Identical fingerprints are deduplicated to one node, and no text is shuffled.
2. Aggregate fixed-size counts over all nodes to group correlated bits into partitions and estimate value frequencies.
   These determine the per-node thresholds; see :mod:`rentlens.llm.pigeonhole`.
3. In each partition, store each node in the cell keyed by the partition's highest bits. Each node also queries the
   cells within its threshold, and probes the values of the lower bits within the remaining radius.
4. Split cells into tiles of bounded size. Each tile verifies its candidates on all 64 bits and emits one edge per
   matched node rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentlens.llm import pigeonhole
from rentlens.llm.arrays import lengths_to_offsets, concat_ranges, find_run_bounds
from rentlens.llm.batches import (
    Columns,
    map_batches,
    apply_text_udf,
    align_batches_to_groups,
)
from rentlens.llm.components import connected_components
from rentlens.llm.corpus import materialise, text_or_empty, expand_struct
from rentlens.llm.pigeonhole import (
    BITS,
    SUBPARTITION_BITS,
    ThresholdAllocator,
    to_bit_matrix,
    extract_bits,
    flips,
)
from rentlens.llm.shingles import find_component_roots
from rentlens.runtime import broadcast_if_small

SEED = 42

_TILE_KEYS = ["partition", "cell", "stored_slice", "query_slice"]
_SHINGLE_BATCH_SIZE = 2**15
_CANDIDATE_BATCH_SIZE = 2**18


def with_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add a signed 64-bit ``fingerprint`` column, with each bit set if it is set in over half the shingle hashes.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lower-cased, joined by single spaces and hashed
    with XXH64. Repeated shingles count each time, and a shorter text is a single shingle. Null, empty and wordless
    texts have fingerprint 0. Other columns pass through unless their name collides with the added column.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    text = text_or_empty().cast("binary")
    return expand_struct(
        docs,
        apply_text_udf(
            lambda texts: [_compute_fingerprints(texts, shingle_words)],
            "fingerprint bigint",
            text,
        ),
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    max_distance: int = 3,
    tile_size: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the
    connected component, and ``component_size`` is its row count. ``tile_size`` only bounds memory and work per task.

    Texts without words share fingerprint 0 and are matched like any others. Duplicate rows get the same result.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input gives
    an empty result.
    """
    fingerprinted = materialise(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    nodes = materialise(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_hamming_edges(nodes, max_distance, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    nodes_with_root = materialise(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    duplicate_groups = nodes_with_root.select("fingerprint", "root").join(
        broadcast_if_small(components.filter(F.col("size") > 1)), "root"
    )
    return fingerprinted.join(
        broadcast_if_small(duplicate_groups.drop("root")), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tile_size: int = 8192
) -> DataFrame:
    """Return (``node``, ``other``) edges spanning the components formed by pairs at most ``max_distance`` bits apart.

    ``nodes`` must have distinct ``fingerprint`` values and is scanned several times.
    """
    if not 0 <= max_distance < BITS or tile_size < 1:
        raise ValueError(
            "max_distance must lie between 0 and 63, and tile_size must be positive"
        )
    nodes, n_nodes = nodes.select("fingerprint"), nodes.count()
    if not n_nodes:
        return nodes.select(
            F.col("fingerprint").alias("node"), F.col("fingerprint").alias("other")
        )
    allocator = _fit_allocator(nodes, n_nodes, max_distance)
    partitions = allocator.partitions
    broadcast_allocator = nodes.sparkSession.sparkContext.broadcast(allocator)
    cell_bits = min(
        max(math.ceil(math.log2(2 * n_nodes / tile_size)), 0), *map(len, partitions)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _cell_entries(
                batch["fingerprint"].to_numpy(), broadcast_allocator.value, cell_bits
            )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(batches, _TILE_KEYS):
            for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                bits = partitions[tile["partition"][0].as_py()]
                fingerprints = tile["fingerprint"].to_numpy()
                radii = tile["radius"].to_numpy()
                yield _spanning_edges(
                    fingerprints, radii, bits[: len(bits) - cell_bits], max_distance
                )

    entries = materialise(
        map_batches(
            nodes,
            assign_cells,
            "partition tinyint, cell bigint, fingerprint bigint, radius tinyint",
        )
    )
    tiles = (
        _assign_tiles(entries, tile_size)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return map_batches(tiles, find_tile_edges, "node bigint, other bigint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = [text.lower().split() for text in texts.to_pylist()]
    joined = b"".join(b" ".join(doc_words) + b" " for doc_words in words if doc_words)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    )
    n_words = np.array([len(doc_words) for doc_words in words], np.int64)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    doc_indices = np.repeat(np.arange(len(words)), n_shingles)
    starts = word_starts[first_words]
    ends = (
        word_starts[first_words + np.minimum(n_words, shingle_words)[doc_indices]] - 1
    )

    bit_counts = np.zeros((len(words), BITS), np.int64)
    for block in (
        slice(offset, offset + _SHINGLE_BATCH_SIZE)
        for offset in range(0, len(first_words), _SHINGLE_BATCH_SIZE)
    ):
        shingles = [
            joined[start:end]
            for start, end in zip(starts[block].tolist(), ends[block].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
        )
        doc_starts = find_run_bounds(doc_indices[block])[:-1]
        # Sum four 16-bit counters per uint64. Blocks are small enough that no counter can overflow into the next.
        counters = np.add.reduceat(
            to_bit_matrix(hashes).astype(np.uint16).view(np.uint64), doc_starts
        )
        bit_counts[doc_indices[block][doc_starts]] += counters.view(np.uint16)
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def _fit_allocator(
    nodes: DataFrame, n_nodes: int, max_distance: int
) -> ThresholdAllocator:
    def count_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        columns = np.packbits(to_bit_matrix(fingerprints).T, axis=1)
        return np.array(
            [
                np.bitwise_count(column & columns).sum(axis=1, dtype=np.int64)
                for column in columns
            ]
        )

    n_partitions = pigeonhole.choose_partition_count(n_nodes, max_distance)
    partitions = pigeonhole.partition_bits_by_correlation(
        _sum_count_matrices(nodes, count_cooccurrences, (BITS, BITS)),
        n_nodes,
        n_partitions,
    )
    subpartitions = [
        sub_bits for bits in partitions for sub_bits in pigeonhole.split_partition(bits)
    ]

    def build_histograms(fingerprints: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(
                    extract_bits(fingerprints, sub_bits), minlength=2**SUBPARTITION_BITS
                )
                for sub_bits in subpartitions
            ]
        )

    return ThresholdAllocator.of(
        partitions,
        _sum_count_matrices(
            nodes, build_histograms, (len(subpartitions), 2**SUBPARTITION_BITS)
        ),
        max_distance,
    )


def _sum_count_matrices(
    nodes: DataFrame,
    count_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-size count matrices returned by ``count_func`` over all batches of fingerprints."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            (count_func(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield np.flatnonzero(counts), counts[counts > 0]

    flat_indices, totals = (
        map_batches(nodes, aggregate_partition, "place bigint, n bigint")
        .groupBy("place")
        .sum("n")
        .toArrow()
        .columns
    )
    matrix = np.zeros(shape, np.int64)
    matrix.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return matrix


def _cell_entries(
    fingerprints: np.ndarray, allocator: ThresholdAllocator, cell_bits: int
) -> Iterator[Columns]:
    """Yield partition, cell, fingerprint and radius (a query's remaining threshold, or -1 for a stored node)."""
    for partition, (bits, thresholds) in enumerate(
        zip(allocator.partitions, allocator.thresholds(fingerprints))
    ):
        cells = extract_bits(fingerprints, bits[len(bits) - cell_bits :])
        partition_ids = np.full(len(fingerprints), partition)
        yield partition_ids, cells, fingerprints, np.full(len(fingerprints), -1)
        for flip_mask in flips(cell_bits, int(thresholds.max(initial=-1))).tolist():
            indices = np.flatnonzero(thresholds >= flip_mask.bit_count())
            yield partition_ids[indices], cells[indices] ^ flip_mask, fingerprints[
                indices
            ], thresholds[indices] - flip_mask.bit_count()


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Hash each cell's stored nodes and queries into slices, and replicate each side across the other side's slices."""
    is_stored = F.col("radius") < 0
    side_predicates = {"stored_slice": is_stored, "query_slice": ~is_stored}

    def get_slice_ids(name: str) -> Column:
        hashed_slice = F.array(F.pmod(F.xxhash64("fingerprint"), F.col(f"n_{name}s")))
        return F.when(side_predicates[name], hashed_slice).otherwise(
            F.sequence(F.lit(0), F.col(f"n_{name}s") - 1)
        )

    slice_counts = [
        F.ceil(F.count_if(predicate) / tile_size).alias(f"n_{name}s")
        for name, predicate in side_predicates.items()
    ]
    cells = (
        entries.groupBy("partition", "cell")
        .agg(*slice_counts)
        .filter("n_stored_slices > 0 AND n_query_slices > 0")
    )
    tiled = entries.join(broadcast_if_small(cells), ["partition", "cell"])
    for name in side_predicates:
        tiled = tiled.withColumn(name, F.explode(get_slice_ids(name)))
    return tiled.select(*_TILE_KEYS, "fingerprint", "radius")


def _spanning_edges(
    fingerprints: np.ndarray,
    radii: np.ndarray,
    bits: pigeonhole.BitPositions,
    max_distance: int,
) -> Columns:
    """Return an edge from each non-root fingerprint in a tile to the smallest one in its connected component."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for query_rows, stored_rows in _iter_candidate_pairs(
        extract_bits(fingerprints, bits), radii, len(bits)
    ):
        is_match = (
            np.bitwise_count(
                (fingerprints[query_rows] ^ fingerprints[stored_rows]).view(np.uint64)
            )
            <= max_distance
        )
        left = roots[node_indices[query_rows[is_match]]]
        right = roots[node_indices[stored_rows[is_match]]]
        roots = find_component_roots(
            len(nodes), left[left != right], right[left != right]
        )[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _iter_candidate_pairs(
    values: np.ndarray, radii: np.ndarray, n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, stored node) row indices whose values are within the query's Hamming radius."""
    stored_rows = np.flatnonzero(radii < 0)
    stored_rows = stored_rows[np.argsort(values[stored_rows])]
    sorted_values = values[stored_rows]
    for radius in np.unique(radii[radii >= 0]).tolist():
        query_rows = np.flatnonzero(radii == radius)
        flip_masks = flips(n_bits, radius)
        for query_batch in np.array_split(
            query_rows,
            math.ceil(len(query_rows) * len(flip_masks) / _CANDIDATE_BATCH_SIZE),
        ):
            probes = (values[query_batch, None] ^ flip_masks).ravel()
            probe_rows = np.repeat(query_batch, len(flip_masks))
            starts = sorted_values.searchsorted(probes)
            n_hits = sorted_values.searchsorted(probes, "right") - starts
            bounds = find_run_bounds(
                np.cumsum(n_hits) // _CANDIDATE_BATCH_SIZE
            ).tolist()
            for block in map(slice, bounds, bounds[1:]):
                yield np.repeat(probe_rows[block], n_hits[block]), stored_rows[
                    concat_ranges(starts[block], n_hits[block])
                ]
