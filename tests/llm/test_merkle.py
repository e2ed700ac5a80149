"""Tests for the Merkle manifest against a recursive pure-Python reference implementation."""

import pytest

from rentlens.llm import merkle
from rentlens.llm.merkle import FIELDS, Manifest, build_manifest
from rentlens.sources.outputs import publish, published
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents

# The last two values would sort in the opposite order under UTF-16.
SOURCES = [None, "", "Z", "a", "é", "\N{HALFWIDTH WHITE CIRCLE}", "😀"]


@pytest.mark.parametrize(
    "fanout, sizes, tile_nodes",
    [
        (3, [1, 2, 3, 4, 9, 730, 28], 1024),
        (2, [5, 1, 8, 17, 4], 4),
        (16, [17, 3], 4),
        (3, [1], 1024),
        (3, [1, 1], 1024),
        (3, [9], 9),
    ],
)
def test_proofs_match_brute_force(spark, monkeypatch, fanout, sizes, tile_nodes):
    monkeypatch.setattr(merkle, "_TILE_NODES", tile_nodes)
    rows = [
        (100 - 7 * n + source_idx, f"text {n}", SOURCES[source_idx])
        for source_idx, size in enumerate(sizes)
        for n in range(size)
    ]
    if len(sizes) > 2:
        rows += [
            rows[0],
            (rows[0][0], "same id", None),
            (None, None, ""),
            (None, "", ""),
            (-1, "ü" * 100_000, "Z"),
        ]
    docs = documents(spark, rows)
    actual = [
        (*row[:-1], list(map(tuple, row.proof)))
        for row in build_manifest(docs, fanout=fanout).proofs().collect()
    ]
    expected = brute_force.build_merkle_proofs(docs.select(*FIELDS).collect(), fanout)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_saved_manifest_verifies_intact_rows_and_rejects_modified_or_unknown_rows(
    spark, tmp_path
):
    rows = [(n, f"text {n}", f"site{n % 2}") for n in range(9)] + [
        (9, None, "site0"),
        (None, "no id", "site1"),
    ]
    with publish(spark, str(tmp_path)) as output:
        build_manifest(documents(spark, [*rows, (0, "same id", "site1")])).save(output)
    manifest = Manifest.load(published(spark, str(tmp_path)))

    # These modifications are synthetic test data.
    modified_rows = [
        (1, "text 1 ", "site1"),
        (2, "text 2", "site1"),
        (9, "", "site0"),
        (77, "text 7", "site1"),
    ]
    intact_rows = [(0, "same id", "site1"), rows[3], rows[-1]]
    result = collect_by_id(
        manifest.verify(documents(spark, modified_rows + intact_rows))
    )
    assert {doc_id for doc_id, row in result.items() if row.verified} == {0, 3, None}
    assert all(
        brute_force.fold(result[n].leaf, result[n].proof) == manifest.root
        for n in (0, 1, 2, 3, 9, None)
    )
    modified_leaf = brute_force.row_digest([1, "site1", "en", 7, "text 1 "])
    assert result[1].folded_root == brute_force.fold(modified_leaf, result[1].proof)
    assert result[77] == (77, None, None, None, None, None, False)


def test_verification_fails_against_empty_manifest(spark):
    manifest = build_manifest(documents(spark, []))
    assert manifest.root is None
    assert [
        row.verified for row in manifest.verify(documents(spark, ["text"])).collect()
    ] == [False]


def test_rejects_fanout_below_two(spark):
    with pytest.raises(ValueError):
        build_manifest(documents(spark, []), fanout=1)
