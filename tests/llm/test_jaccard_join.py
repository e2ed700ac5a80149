"""Tests for the Jaccard similarity join and connected components."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.llm import shingles
from rentlens.llm.arrays import hash_spans, mix
from rentlens.llm.components import connected_components
from rentlens.llm.jaccard_join import jaccard_groups, deduplicate_by_jaccard
from rentlens.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
)


def make_near_duplicate_texts():
    """Build near-duplicate clusters, a transitive chain, size-band and threshold boundary cases, and very short texts."""
    words = random_text("chain", 400).split(" ")
    texts = [" ".join(words[start : start + 100]) for start in range(0, 60, 6)]
    texts += [
        replace_random_words(random_text("family", 150), n, n % 5) for n in range(40)
    ]
    texts += [
        random_text("edge", n + 3) for n in (108, 109, 120, 127, 128, 129, 150, 151)
    ]
    texts += [
        random_text("exact", 20),
        random_text("exact", 23),
        random_text("below", 19),
        random_text("below", 23),
    ]
    texts += [f"{random_text(n, 25)} {random_text('footer', 60)}" for n in range(20)]
    texts += [
        None,
        None,
        "",
        " \t",
        "one",
        "ONE",
        "one two",
        "One\nTwo",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "tile_sets"), [(4, 85, 256), (5, 80, 4), (1, 50, 16)]
)
def test_groups_and_link_counts_match_brute_force(spark, size, percent, tile_sets):
    texts = make_near_duplicate_texts()
    result = collect_by_id(
        jaccard_groups(documents(spark, texts), size, percent, tile_sets)
    )
    actual = {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force.find_jaccard_components(
        dict(enumerate(texts)), size, percent
    )


def make_dense_cluster_texts():
    """Build two dense clusters with close, borderline and non-matching variants of the original, plus exact duplicates."""
    texts = [
        replace_random_words(random_text(cluster, 140), f"{cluster} {n}", n % 6)
        for cluster in ("first", "second")
        for n in range(60)
    ]
    return [*texts, *texts[::7], *make_near_duplicate_texts()]


def test_dense_block_cores_preserve_results(spark):
    texts = make_dense_cluster_texts()
    docs = documents(spark, texts)
    expected = brute_force.find_jaccard_components(dict(enumerate(texts)), 4, 80)
    result = collect_by_id(jaccard_groups(docs, 4, 80, tile_sets=3))
    actual = {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in result.items()
    }
    assert actual == expected
    assert set(collect_by_id(deduplicate_by_jaccard(docs, 4, 80, tile_sets=3))) == {
        component_id for _, component_id, _ in expected.values()
    }


def test_counts_large_near_duplicate_group_without_pairwise_comparison(spark):
    n_copies = 30_000
    text = F.concat(F.lit(f"{random_text('mirrored', 100)} mirror"), "id")
    groups = jaccard_groups(
        spark.range(n_copies).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert groups.groupBy("component_id", "n_links").count().collect() == [
        (0, n_copies - 1, n_copies)
    ]


def test_template_variants_match_brute_force_across_tiles(spark):
    texts = [
        replace_random_words(random_text("template", 200), n, 3) for n in range(700)
    ]
    result = collect_by_id(
        jaccard_groups(documents(spark, texts), 4, 85, tile_sets=250)
    )
    actual = {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force.find_jaccard_components(dict(enumerate(texts)), 4, 85)
    assert 0 < sum(n_links > 0 for *_, n_links in actual.values()) < len(texts)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 30), max_size=6), min_size=2, max_size=30),
    st.integers(50, 100),
)
def test_verified_pairs_in_tile_of_similar_sets_match_exact_jaccard(edits, percent):
    raw_sets = [set(range(20)) ^ edit for edit in edits]
    hashed_sets = [
        np.sort(mix(np.array(list(raw_set), np.uint64))) for raw_set in raw_sets
    ]
    bitmaps = [
        np.frombuffer(shingles.bitmap(hashes), np.uint64) for hashes in hashed_sets
    ]
    candidate_mask = shingles.candidate_pair_mask(
        np.array([len(hashes) for hashes in hashed_sets]),
        bitmaps,
        len(hashed_sets),
        percent,
    )
    pairs = itertools.combinations(enumerate(raw_sets), 2)
    expected = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert (
        list(
            zip(*shingles.verify_candidate_pairs(hashed_sets, candidate_mask, percent))
        )
        == expected
    )


@settings(deadline=None)
@given(st.integers(1, 300), st.integers(0, 40), st.integers(0, 40))
def test_bitmap_filter_has_no_false_negatives(n_shared, n_left, n_right):
    all_hashes = mix(np.arange(n_left + n_shared + n_right, dtype=np.uint64))
    hashed_sets = [all_hashes[: n_left + n_shared], all_hashes[n_left:]]
    bitmaps = [
        np.frombuffer(shingles.bitmap(hashes), np.uint64) for hashes in hashed_sets
    ]
    sizes = np.array([len(hashes) for hashes in hashed_sets])
    assert shingles.candidate_pair_mask(
        sizes, bitmaps, 1, 100 * n_shared // len(all_hashes)
    )[0, 1]


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 50)
    rows = [
        (None, text),
        (7, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (3, other_text),
        (8, ""),
        (9, None),
    ]
    deduplicated = [
        (row["doc_id"], row["text"] or "")
        for row in deduplicate_by_jaccard(documents(spark, rows)).collect()
    ]
    assert sorted(deduplicated) == sorted(
        [(3, replace_random_words(text, 0, 1)), (3, other_text), (8, ""), (9, "")]
    )


def test_remaining_columns_break_ties_on_id_and_text(spark):
    rows = [
        (doc_id, random_text(doc_id, 20), source)
        for doc_id, sources in enumerate(["bca", "acb"])
        for source in sources
    ]
    assert [
        row["source"]
        for row in deduplicate_by_jaccard(documents(spark, rows)).collect()
    ] == ["a", "a"]


def test_swapping_shifted_halves_of_a_word_changes_its_hash():
    step = 0x9E3779B97F4A7C15
    lanes = np.array([5, 9, (9 - step) % 2**64, 5 + step], np.uint64)
    assert len(set(hash_spans(lanes, np.array([0, 2]), np.array([2, 4])).tolist())) == 2


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            literal_table(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
