"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Linked sets have similar sizes, so they share a size band. Their prefixes (their rarest shingles) also intersect.
   All sets in a band that share a prefix shingle are assigned to the block of the first such set. Blocks overlap,
   every link falls within a block, and unrelated sets rarely share one. Shingle frequencies are estimated with a
   fixed-size count sketch of the whole corpus, which keeps boilerplate out of the prefixes.
3. Sets in an oversized block are compared with one pivot. Jaccard distance is a metric, so all sets within half the
   maximum distance of the pivot link with each other. They form a core, whose links are counted without a search.
4. Blocks are split into tiles of bounded size, skipping tiles within a block's largest core. The first pass over the
   tiles uses signature popcounts as an upper bound on each overlap. Only sets that still have a candidate pair have
   their shingles shuffled for the second pass, which intersects the sorted arrays. Both passes process a pair only in
   the first block that contains it. For near-duplicates, an array stores only its set's difference from the majority.
5. Each tile emits a link count per member and one edge to its first linked member, never the full list of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm import shingles
from rentlens.llm.arrays import RaggedArray
from rentlens.llm.batches import (
    Columns,
    chunk_bounds,
    map_batches,
    apply_text_udf,
    align_batches_to_groups,
)
from rentlens.llm.components import connected_components
from rentlens.llm.corpus import (
    KEY,
    join_document_results,
    key_columns,
    select_keyed_texts,
    materialise,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from rentlens.runtime import broadcast_if_small, measure

_SKETCH_CELLS = 2**20
_SKETCH_PARTS = 1024
_TILE_SETS = 512
_TILE_SHINGLES = 2**19
_TILE_KEYS = ["block", "low", "high"]

# Above this many sets or slices, finding a block's core is worth the extra pass.
_CROWDED_SETS, _CROWDED_SLICES = 1024, 8


class _Tile(NamedTuple):
    """A tile's ``rows`` in its batch. ``possible`` masks the new pairs outside cores that pass the signature filter."""

    rows: slice
    possible: np.ndarray


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_sets: int = _TILE_SETS,
) -> DataFrame:
    """Return doc_id, the document key, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` for each row.

    A document's set contains its distinct shingles of ``shingle_words`` words, with ASCII letters lower-cased, or its
    whole word sequence if that is shorter. Shingles are compared by 58-bit hashes. Two documents are linked if their
    intersection is at least ``percent`` of their union. ``component_id`` is the smallest id in the connected component,
    ``n_links`` counts the linked documents, and ``is_first`` flags the first document of each component. ``tile_sets``
    only limits memory use.

    Text that is null, empty or has no words yields no shingles and no links. Duplicate rows count as one document and
    get the same result. ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _compute_groups(
        docs, shingle_words, percent, tile_sets, core_percent=(100 + percent) / 2
    )


def deduplicate_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_sets: int = _TILE_SETS,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each :func:`jaccard_groups` component.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON. Link counts are
    not needed here, so every set linked to a pivot is assigned to its core.
    """
    groups = _compute_groups(
        docs, shingle_words, percent, tile_sets, core_percent=percent
    )
    row_counts = groups.groupBy(*KEY, "is_first").count()
    joined, result_col = join_document_results(
        docs,
        broadcast_if_small(
            row_counts.filter(~F.col("is_first") | (F.col("count") > 1))
        ),
    )
    rank_col = unique_column_name(joined, "rank")
    window = Window.partitionBy(result_col).orderBy(rank_col)
    duplicates = joined.filter(F.col(result_col)["is_first"]).withColumn(
        rank_col, F.to_json(F.struct("*"))
    )
    deduped = (
        duplicates.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        joined.filter(F.col(result_col).isNull()).unionByName(deduped).drop(result_col)
    )


def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    tile_sets: int,
    core_percent: float,
) -> DataFrame:
    """Compute :func:`jaccard_groups`, treating sets at least ``core_percent`` similar to the same pivot as linked."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    signatures = materialise(_compute_signatures(docs, shingle_words, percent))
    distinct_sets = materialise(_group_identical_sets(signatures))
    rows = signatures.withColumnRenamed("row_no", "node")
    nodes = rows.join(
        broadcast_if_small(rows.select("node").join(distinct_sets, "node", "anti")),
        "node",
        "anti",
    )

    blocks = materialise(_assign_blocks(nodes, percent))
    weighted_nodes = nodes.join(distinct_sets.select("node", "copies"), "node")
    cores = _assign_cores(
        blocks,
        weighted_nodes,
        docs,
        shingle_words,
        core_percent,
        min(_CROWDED_SETS, _CROWDED_SLICES * tile_sets),
    )
    members = blocks.join(cores.select("node", "core"), "node", "left")
    candidates = materialise(
        _filter_candidate_members(_assign_slices(members, tile_sets), nodes, percent)
    )
    links = _links(
        _assign_slices(candidates, tile_sets),
        weighted_nodes,
        docs,
        shingle_words,
        percent,
    )
    components = materialise(
        _summarise_components(
            distinct_sets, materialise(links.unionByName(_build_core_edges(cores)))
        )
    )

    is_first = F.coalesce(F.col("first") == F.struct(*KEY), F.lit(True))
    return signatures.join(components, "digest", "left").select(
        "doc_id",
        *KEY,
        F.col("size").alias("n_shingles"),
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        is_first.alias("is_first"),
    )


def _compute_signatures(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each row's doc_id, key and unique row_no, with the size, digest, prefix and bitmap of its shingle set."""
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, shingle_words)
    )

    def build_signatures(texts: pa.Array) -> Columns:
        rows = []
        for hashes in shingles.build_shingle_sets(texts, shingle_words):
            frequency_order = np.argsort(
                frequency_levels.value[_sketch_cell_indexes(hashes)], kind="stable"
            )
            prefix = hashes[frequency_order[: len(hashes) * (100 - percent) // 100 + 1]]
            digest = hashlib.sha256(hashes).digest()[:16]
            rows.append(
                (len(hashes), digest, prefix.view(np.int64), shingles.bitmap(hashes))
            )
        return list(zip(*rows))

    signature = apply_text_udf(
        build_signatures,
        "size bigint, digest binary, prefix array<bigint>, bitmap binary",
        F.col("text"),
    )
    rows = docs.select("doc_id", *key_columns(), text_or_empty().alias("text"))
    return (
        expand_struct(rows, signature)
        .drop("text")
        .withColumn("row_no", F.monotonically_increasing_id())
    )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return each digest's representative row (``node``), first document and distinct document count (``copies``)."""
    by_digest = signatures.filter(F.col("size") > 0).groupBy("digest")
    return by_digest.agg(
        F.min("row_no").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.min(F.struct(*KEY)).alias("first"),
        F.count_distinct(*KEY).alias("copies"),
    )


def _sketch_cell_indexes(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_SKETCH_CELLS - 1)).view(np.int64)


def _estimate_frequency_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Return a frequency level per sketch cell: 0 for a typical count, plus one for each doubling of its excess."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_SKETCH_CELLS, np.uint32)
        for batch in batches:
            for start, end in chunk_bounds(batch["text"]):
                hashes = np.concatenate(
                    shingles.build_shingle_sets(batch["text"][start:end], shingle_words)
                )
                np.add.at(counts, _sketch_cell_indexes(hashes), np.uint32(1))
        yield np.arange(_SKETCH_PARTS), [
            part.tobytes() for part in np.split(counts, _SKETCH_PARTS)
        ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            for part, counts in zip(
                batch["part"].to_pylist(),
                RaggedArray.of(batch["counts"], np.uint32).split(),
            ):
                totals[part] = totals.get(part, 0) + counts.astype(np.int64)
        yield list(totals), [counts.tobytes() for counts in totals.values()]

    schema = "part bigint, counts binary"
    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")), count_shingles, schema
    )
    sketch = np.zeros((_SKETCH_PARTS, _SKETCH_CELLS // _SKETCH_PARTS))
    for part, counts in map_batches(
        partial_counts.repartition("part"), merge_counts, schema
    ).collect():
        sketch[part] = np.frombuffer(counts, np.int64)
    median, p90 = np.quantile(sketch, [0.5, 0.9])
    return np.log2(
        np.maximum((sketch.ravel() - median) / (p90 - median + 1), 1)
    ).astype(np.uint8)


def _assign_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Return (block, node, size) memberships. Each set is also placed in the band of its smallest possible match."""
    size = F.col("size")
    bands = F.sequence(
        F.length(F.bin(F.floor(size * percent / 100))), F.length(F.bin(size))
    )
    postings = (
        nodes.select("node", "size", "prefix", F.explode(bands).alias("band"))
        .select("node", "size", "band", F.explode("prefix").alias("code"))
        .select("node", "size", "band", F.xxhash64("code", "band").alias("token"))
    )
    leaders = (
        postings.groupBy("token")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
        .select("token", "leader")
    )
    members = postings.join(materialise(leaders), "token")
    return members.select(
        F.xxhash64("leader", "band").alias("block"), "node", "size"
    ).distinct()


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each node's ``text``. If the node keys are small enough to broadcast, no other texts are shuffled."""
    staged = materialise(nodes)
    return (
        select_keyed_texts(docs)
        .join(broadcast_if_small(staged.select(*KEY)), KEY, "semi")
        .dropDuplicates(KEY)
        .join(staged, KEY)
    )


def _assign_cores(
    blocks: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    percent: float,
    size_threshold: int,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for nodes at least ``percent`` similar to their largest block's pivot.

    Only blocks with more than ``size_threshold`` sets have a pivot. The pivot is the most likely original: the set with
    the most copies, with ties broken by document key.
    """

    def compare_to_pivots(texts: pa.Array, pivots: pa.Array) -> Columns:
        pairs = list(
            zip(
                shingles.build_shingle_sets(texts, shingle_words),
                shingles.build_shingle_sets(pivots, shingle_words),
            )
        )
        overlaps = np.array(
            [
                len(np.intersect1d(member, pivot, assume_unique=True))
                for member, pivot in pairs
            ]
        )
        return [
            100 * overlaps
            >= percent
            * (
                np.array([len(member) + len(pivot) for member, pivot in pairs])
                - overlaps
            )
        ]

    oversized_blocks = measure(
        blocks.groupBy("block").count().filter(F.col("count") > size_threshold)
    )
    if not oversized_blocks.n_rows:
        return nodes.select("node", "copies", F.col("node").alias("core")).filter(
            F.lit(False)
        )
    largest_block = F.max_by("block", F.struct("count", "block")).alias("block")
    node_blocks = (
        blocks.join(oversized_blocks.join_side(), "block")
        .groupBy("node")
        .agg(largest_block)
    )
    members = materialise(
        _join_texts(
            nodes.select("node", *KEY, "copies").join(node_blocks, "node"), docs
        )
    )
    pivot_nodes = members.groupBy("block").agg(
        F.min_by("node", F.struct(-F.col("copies"), *KEY)).alias("node")
    )
    pivots = members.join(broadcast_if_small(pivot_nodes), ["block", "node"]).select(
        "block", "node", "text"
    )
    paired = members.join(
        broadcast_if_small(pivots.toDF("block", "core", "pivot")), "block"
    )
    compared = expand_struct(
        paired,
        apply_text_udf(
            compare_to_pivots, "is_close boolean", F.col("text"), F.col("pivot")
        ),
    )
    return materialise(compared.filter("is_close").select("node", "copies", "core"))


def _build_core_edges(cores: DataFrame) -> DataFrame:
    """Build an edge from each core ``node`` to its pivot (``other``), counting documents in the rest of the core."""
    totals = cores.groupBy("core").agg(F.sum("copies").alias("total"))
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return cores.join(broadcast_if_small(totals), "core").select(
        "node", F.col("core").alias("other"), n_links
    )


def _assign_slices(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each member a ``slice`` of its block, which forms a tile with each of the first ``n_partners`` slices.

    Slices of the block's largest core come last and are not paired with each other. Members with no tile are dropped.
    """

    def count_slices(n_sets: Column, n_shingles: Column) -> Column:
        return F.ceil(F.greatest(n_sets / tile_sets, n_shingles / _TILE_SHINGLES))

    core_stats = members.groupBy("block", "core").agg(
        F.count("*").alias("n_sets"), F.sum("size").alias("n_shingles")
    )
    largest_core = F.max(
        F.when(F.col("core").isNotNull(), F.struct("n_sets", "n_shingles", "core"))
    )
    inner_sets = F.zeroifnull(largest_core["n_sets"])
    inner_shingles = F.zeroifnull(largest_core["n_shingles"])
    layouts = core_stats.groupBy("block").agg(
        largest_core["core"].alias("largest"),
        count_slices(inner_sets, inner_shingles).alias("n_inner"),
        count_slices(
            F.sum("n_sets") - inner_sets, F.sum("n_shingles") - inner_shingles
        ).alias("n_outer"),
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    node_hash = F.xxhash64("node")
    split_layouts = broadcast_if_small(layouts.filter((n_inner > 0) | (n_outer > 1)))
    in_largest_core = F.col("core") == F.col("largest")
    slice_id = F.when(in_largest_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_partners = F.when(in_largest_core, n_outer).otherwise(n_outer + n_inner)
    return (
        members.join(split_layouts, "block", "left")
        .fillna({"n_inner": 0, "n_outer": 1})
        .select(
            *members.columns, slice_id.alias("slice"), n_partners.alias("n_partners")
        )
        .filter(F.col("n_partners") > 0)
    )


def _places(members: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``core`` and its slice assignments collected into ``blocks``."""
    assignments = F.collect_list(F.struct("block", "slice", "n_partners")).alias(
        "blocks"
    )
    return members.groupBy("node").agg(F.max("core").alias("core"), assignments)


def _map_tiles(
    nodes: DataFrame,
    percent: int,
    func: Callable[[pa.RecordBatch, Iterator[_Tile]], Columns],
    schema: str,
) -> DataFrame:
    """Replicate each node to the tiles of its slices, repartition by tile and apply ``func`` to each batch of tiles."""
    slice_id = F.col("slice")
    other_id = F.col("other_slice")
    tiled = (
        nodes.select("*", F.inline("blocks"))
        .withColumn(
            "earlier_blocks",
            F.filter(F.col("blocks.block"), lambda block: block < F.col("block")),
        )
        .withColumn(
            "other_slice", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
        )
        .withColumns(
            {
                "low": F.least(slice_id, other_id),
                "high": F.greatest(slice_id, other_id),
                "is_right": slice_id > other_id,
            }
        )
        .drop("blocks", "slice", "other_slice", "n_partners")
    )

    def iter_tiles(batch: pa.RecordBatch, bounds: list[int]) -> Iterator[_Tile]:
        sizes = batch["size"].to_numpy()
        is_right = batch["is_right"].to_pylist()
        bitmaps = RaggedArray.of(batch["bitmap"], np.uint64).split()
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        cores = batch["core"].fill_null(batch["node"]).to_numpy()
        earlier_blocks = batch["earlier_blocks"].to_pylist()
        for rows in map(slice, bounds, bounds[1:]):
            n_left = is_right[rows].count(False)
            if is_diagonal[rows.start] or 0 < n_left < len(sizes[rows]):
                candidate_mask = shingles.candidate_pair_mask(
                    sizes[rows], bitmaps[rows], n_left, percent
                )
                candidate_mask &= cores[rows][:n_left, None] != cores[rows]
                yield _Tile(
                    rows,
                    candidate_mask
                    & ~_shares_earlier_block(earlier_blocks[rows], n_left),
                )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch, iter_tiles(batch, bounds.tolist()))
            for batch, bounds in align_batches_to_groups(batches, _TILE_KEYS)
        )

    return map_batches(
        tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "is_right", "node"
        ),
        process_partition,
        schema,
    )


def _filter_candidate_members(
    members: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Keep the memberships with at least one candidate pair that passes the signature filter."""

    def select_candidates(batch: pa.RecordBatch, tiles: Iterator[_Tile]) -> Columns:
        is_candidate = np.zeros(len(batch), bool)
        for rows, candidate_mask in tiles:
            is_candidate[rows] = candidate_mask.any(axis=0)
            is_candidate[rows][: len(candidate_mask)] |= candidate_mask.any(axis=1)
        return (
            batch.select(["block", "node", "size", "core"]).filter(is_candidate).columns
        )

    with_signatures = _places(members).join(
        nodes.select("node", "size", "bitmap"), "node"
    )
    return _map_tiles(
        with_signatures,
        percent,
        select_candidates,
        "block bigint, node bigint, size bigint, core bigint",
    ).distinct()


def _links(
    members: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """For each tile and linked ``node``, return a connected ``other`` node and the linked document count in that tile."""

    def verify_candidates(batch: pa.RecordBatch, tiles: Iterator[_Tile]) -> Columns:
        sets = RaggedArray.of(batch["codes"], np.uint64).split()
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for rows, candidate_mask in tiles:
            left, right = shingles.verify_candidate_pairs(
                sets[rows], candidate_mask, percent
            )
            np.add.at(n_links[rows], left, copies[rows][right])
            np.add.at(n_links[rows], right, copies[rows][left])
            roots[rows] = rows.start + shingles.find_component_roots(
                rows.stop - rows.start, left, right
            )
        is_linked = n_links > 0
        node_ids = batch["node"].to_numpy()
        return node_ids[is_linked], node_ids[roots[is_linked]], n_links[is_linked]

    def encode_shingle_sets(texts: pa.Array) -> Columns:
        return [
            [
                hashes.tobytes()
                for hashes in shingles.build_shingle_sets(texts, shingle_words)
            ]
        ]

    with_texts = _join_texts(
        nodes.select("node", *KEY, "size", "bitmap", "copies").join(
            _places(members), "node"
        ),
        docs,
    )
    with_sets = expand_struct(
        with_texts, apply_text_udf(encode_shingle_sets, "codes binary", F.col("text"))
    )
    return _map_tiles(
        with_sets.drop(*KEY, "text"),
        percent,
        verify_candidates,
        "node bigint, other bigint, n_links bigint",
    )


def _shares_earlier_block(
    earlier_blocks: Sequence[list[int]], n_left: int
) -> np.ndarray:
    """Return a mask of (left member, member) pairs sharing an earlier block. A pair counts only in its first block."""
    members_by_block: dict[int, list[int]] = {}
    for member, blocks in enumerate(earlier_blocks):
        for block in blocks:
            members_by_block.setdefault(block, []).append(member)
    seen_pairs = np.zeros((n_left, len(earlier_blocks)), bool)
    for members in (
        members for members in members_by_block.values() if len(members) > 1
    ):
        in_block = np.bincount(members, minlength=len(earlier_blocks)) > 0
        seen_pairs[in_block[:n_left]] |= in_block
    return seen_pairs


def _summarise_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """For each digest, return the id and key of its component's first document and the link count per document."""
    nodes = materialise(
        distinct_sets.join(connected_components(links), "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
            }
        )
    )
    first_docs = materialise(
        nodes.groupBy("root").agg(
            F.min("first_id").alias("first_id"), F.min("first").alias("first")
        )
    )
    return (
        nodes.select("digest", "root", "n_links").join(first_docs, "root").drop("root")
    )
