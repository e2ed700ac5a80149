"""Merkle manifests: a root digest for a whole dataset and a short inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Each level is built with a
pivot: conditional aggregates spread a parent's children across ``fanout`` slot columns. The parent is the hash of all
slots, and a child's siblings are the other slots.

Up to about a thousand adjacent nodes form a tile. One shuffle co-locates them for all pivots in their subtree, and one
join later attaches the results as proofs. A trillion rows therefore need five tiers of tiles, a large source causes no
partition skew, and neither texts nor leaf proofs are shuffled.

All digests are lower-case hex SHA-256, and parent digests are computed over those hex strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import materialise, expand_struct
from rentlens.operators.joins import join_groups
from rentlens.operators.selection import with_global_row_number
from rentlens.runtime import broadcast_if_small, measure
from rentlens.sources.outputs import Version

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The node's left and right sibling digests at each level, from leaf to root.
PROOF = "array<struct<left: string, right: string>>"

_TILE_NODES = 1024


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, serialising each as its UTF-8 length, a colon and its value, or as '-' if null."""
    values = (F.col(name).cast("string") for name in fields)
    return _digest(
        *(
            F.coalesce(
                F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
            )
            for v in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its inclusion proof. This is sufficient to verify a single row."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _digest(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees, stored in about 1.5 digests per row. Proofs are built on demand.

    ``source_tiers`` holds the tiles above the ``leaves``, and ``top_tiers`` those above the ``subroots``, both ordered
    bottom-up. ``root`` is None for an empty dataset.
    """

    fields: Sequence[str]
    fanout: int
    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    source_tiers: Sequence[DataFrame]
    top_tiers: Sequence[DataFrame]

    def proofs(self) -> DataFrame:
        """Return doc_id, source, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of the dataset."""
        return self._with_proofs(self.leaves).select(
            "doc_id", "source", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning doc_id, its recorded digests and proof, ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the row's current values and the recorded proof (see :meth:`proofs`). The row
        is verified if that equals the manifest's root. When several entries share an id, including null, the row is
        checked against the first entry with the same digest, falling back to the first entry. Rows with unknown ids get
        nulls and fail verification. Duplicate rows get the same result, and columns other than the manifest's fields
        are ignored.
        """
        first_entry = F.min(F.struct("tree", "position", "leaf"))
        entries_by_id = materialise(
            self.leaves.groupBy("doc_id").agg(
                first_entry.alias("entry"), (F.count("*") > 1).alias("is_shared")
            )
        )
        matched = join_groups(
            docs.select("doc_id", row_digest(self.fields).alias("found")),
            entries_by_id,
            ["doc_id"],
        )
        if not (
            duplicate_ids := entries_by_id.filter("is_shared").select("doc_id")
        ).isEmpty():
            leaves_by_digest = join_groups(
                self.leaves, duplicate_ids, ["doc_id"], "semi"
            ).groupBy(F.col("leaf").alias("found"))
            matched = matched.join(
                broadcast_if_small(leaves_by_digest.agg(first_entry.alias("equal"))),
                "found",
                "left",
            )
            matched = matched.withColumn("entry", F.coalesce("equal", "entry"))
        with_proofs = self._with_proofs(matched.select("doc_id", "found", "entry.*"))
        with_roots = expand_struct(
            with_proofs,
            F.struct(
                compute_root_from_proof(F.col("found"), F.col("proof")).alias(
                    "folded_root"
                )
            ),
        )
        verified = F.coalesce(
            F.col("folded_root") == F.col("root"), F.lit(False)
        ).alias("verified")
        return with_roots.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def save(self, version: Version) -> None:
        """Write the manifest so that later copies of the dataset can be verified against it."""
        version.save("leaves", self.leaves)
        version.save("subroots", self.subroots)
        tiers_by_name = {"source_tiers": self.source_tiers, "top_tiers": self.top_tiers}
        for name, tiers in tiers_by_name.items():
            for height, tiles in enumerate(tiers):
                version.save(f"{name}/{height}", tiles)
        metadata = {"fields": self.fields, "fanout": self.fanout, "root": self.root}
        version.write_json(
            "manifest.json",
            {
                **metadata,
                "heights": {name: len(tiers_by_name[name]) for name in tiers_by_name},
            },
        )

    @classmethod
    def load(cls, version: Version) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        metadata = version.read_json("manifest.json")
        heights = metadata.pop("heights")
        tiers_by_name = {
            name: [version.load(f"{name}/{height}") for height in range(n)]
            for name, n in heights.items()
        }
        return cls(
            **metadata,
            leaves=version.load("leaves"),
            subroots=version.load("subroots"),
            **tiers_by_name,
        )

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        """Add subroot, root and proof to rows that identify a leaf by ``tree`` and ``position``.

        Proofs are built top-down, so steps shared by many leaves are shuffled only once.
        """
        top_tier, *lower_tiers = [*reversed(self.top_tiers), self.subroots]
        subroots = self._descend(
            top_tier.withColumn("proof", F.array().cast(PROOF)), lower_tiers
        )
        source_roots = subroots.select(
            F.col("source_tree").alias("tree"), "subroot", "proof"
        )
        top_tier, *lower_tiers = [*reversed(self.source_tiers), entries]
        with_proofs = self._descend(
            top_tier.join(source_roots, "tree", "left"), lower_tiers, "subroot"
        )
        return with_proofs.withColumn(
            "root", F.when(F.isnotnull("proof"), F.lit(self.root).cast("string"))
        )

    def _descend(
        self,
        tiles: DataFrame,
        lower_tiers: Sequence[DataFrame],
        *inherited_columns: str,
    ) -> DataFrame:
        """Propagate proofs down the tiers, prepending each node's steps within its tile to the tile's ``proof``."""
        tile, (*subtree_sizes, tile_size) = F.col("tile"), _subtree_sizes(self.fanout)

        def build_proof_step(level: int, subtree_size: int) -> Column:
            children = F.get(
                F.get(tile["levels"], level),
                F.expr(f"int(position % {tile_size} DIV {subtree_size * self.fanout})"),
            )
            slot_index = F.expr(f"position DIV {subtree_size}") % self.fanout
            slots = list(enumerate(_slot_names(self.fanout)))
            left = F.concat_ws(
                "", *(F.when(slot_index > i, children[name]) for i, name in slots)
            )
            right = F.concat_ws(
                "", *(F.when(slot_index < i, children[name]) for i, name in slots)
            )
            return F.struct(left.alias("left"), right.alias("right"))

        steps = F.slice(
            F.array(*(build_proof_step(*level) for level in enumerate(subtree_sizes))),
            1,
            F.array_size(tile["levels"]),
        )
        columns = {
            "proof": F.concat(steps, tile["proof"]),
            **{name: tile[name] for name in inherited_columns},
        }
        join_condition = [
            F.col("tree") == tile["tree"],
            F.expr(f"position DIV {tile_size}") == tile["position"],
        ]
        for nodes in lower_tiers:
            joined = nodes.join(
                tiles.select(F.struct("*").alias("tile")), join_condition, "left"
            )
            tiles = joined.withColumns(columns).drop("tile")
        return tiles


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 3
) -> Manifest:
    """Build the manifest for a table with ``doc_id``, ``source`` and the ``fields`` to hash; see :func:`row_digest`.

    Each source's leaves are sorted by ascending id. Consecutive groups of ``fanout`` nodes, including a partial last
    group, are hashed into parents until one node remains. A single leaf is its own subroot, and a single subroot is
    the root. Sources are sorted by their UTF-8 bytes, nulls first.

    Every row is a leaf, including duplicates. Null ids sort last, and ties on id are broken by digest. Null and empty
    texts hash differently, and texts are hashed in full. Other columns are ignored, and empty input produces a
    manifest with no root or proofs.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    hashed = materialise(
        docs.select("doc_id", "source", row_digest(fields).alias("leaf"))
    )
    numbered = with_global_row_number(
        hashed, ["source", F.asc_nulls_last("doc_id"), "leaf"], "serial", "bigint"
    )
    sources = measure(
        numbered.groupBy("source").agg(
            F.min("serial").alias("tree"), F.count("*").alias("level_size")
        )
    )
    position = F.col("serial") - F.col("tree")
    leaves = materialise(
        join_groups(numbered, sources.join_side(), ["source"]).withColumn(
            "position", position
        )
    )
    source_tiers, source_roots = _build_tiers(
        leaves.withColumnRenamed("leaf", "node"), fanout
    )

    subroot_digests = source_roots.select(
        F.col("tree").alias("source_tree"), F.col("node").alias("subroot")
    )
    top_tree_columns = {
        "tree": F.lit(0).cast("bigint"),
        "level_size": F.lit(sources.n_rows).cast("bigint"),
    }
    subroots = materialise(
        with_global_row_number(
            subroot_digests, ["source_tree"], "position", "bigint"
        ).withColumns(top_tree_columns)
    )
    top_tiers, root_node = _build_tiers(
        subroots.withColumnRenamed("subroot", "node"), fanout
    )
    root = root_node.first()["node"] if sources.n_rows else None
    return Manifest(
        list(fields), fanout, root, leaves, subroots, source_tiers, top_tiers
    )


def _build_tiers(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees bottom-up in parallel, returning the tiles of each tier and the root of each tree.

    ``nodes`` has a ``tree``, a ``position`` among the ``level_size`` nodes of that tree, and the digest as ``node``.
    """
    tiers, (max_level_size,) = [], nodes.agg(F.zeroifnull(F.max("level_size"))).first()
    while max_level_size > _subtree_sizes(fanout)[-1] ** len(tiers):
        tiers.append(materialise(_build_tiles(nodes, fanout)))
        nodes = tiers[-1].drop("levels")
    return tiers, nodes


def _build_tiles(nodes: DataFrame, fanout: int) -> DataFrame:
    """Return the root of each tile, with the child slots of its internal nodes as ``levels``.

    Once a tree is reduced to one node, that node is propagated unchanged and adds no level.
    """
    (*subtree_sizes, tile_size), slot_names, level_size = (
        _subtree_sizes(fanout),
        _slot_names(fanout),
        F.col("level_size"),
    )
    slot_index = F.col("position") % fanout
    parent_position = F.expr(f"position DIV {fanout}").alias("position")
    slot_aggs = [
        F.max(F.when(slot_index == i, F.col("node"))).alias(name)
        for i, name in enumerate(slot_names)
    ]
    nodes = nodes.withColumn("tile", F.expr(f"position DIV {tile_size}")).repartition(
        "tree", "tile"
    )
    levels: list[str] = []
    for subtree_size in subtree_sizes:
        level_aggs = (F.flatten(F.collect_list(level)).alias(level) for level in levels)
        parents = nodes.groupBy("tree", "tile", level_size, parent_position).agg(
            *slot_aggs, *level_aggs
        )
        levels.append(f"level_{len(levels)}")
        node = F.when(level_size > subtree_size, _digest(*slot_names)).otherwise(
            F.col(slot_names[0])
        )
        nodes = parents.withColumns(
            {"node": node, levels[-1]: F.array(F.struct("position", *slot_names))}
        )
    height = sum(
        (level_size > subtree_size).cast("int") for subtree_size in subtree_sizes
    )
    return nodes.select(
        "tree",
        "position",
        F.expr(f"(level_size - 1) DIV {tile_size} + 1").alias("level_size"),
        "node",
        F.slice(F.array(*map(F.sort_array, levels)), 1, height).alias("levels"),
    )


def _subtree_sizes(fanout: int) -> list[int]:
    """Return the number of bottom-level nodes under one node at each level of a tile, including its root."""
    return list(
        takewhile(
            lambda size: size <= max(_TILE_NODES, fanout),
            (fanout**level for level in count()),
        )
    )


def _slot_names(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)
