"""Tests for spelling variant grouping against a reference that enumerates every edit. Misspellings are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens import runtime
from rentlens.llm.edit_filters import (
    BloomFilterLayout,
    BloomFilterShard,
    EncodedWords,
    bloom_bit_masks,
)
from rentlens.llm.spelling import group_spellings, extract_word_occurrences
from rentlens.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import assert_rows


def make_word_occurrences(spark, counts):
    return literal_table(
        spark, [(word,) for word, n in counts.items() for _ in range(n)], "word string"
    ).repartition(3)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "receive": 625,
        "receve": 125,
        "recevé": 25,
        "récevé": 5,
        "recieve": 5,
        "rceve": 9,
        "receives": 126,
    }
    counts |= {"colour": 25, "colouR": 25, "colout": 5, "colous": 4, None: 9, "": 9}
    expected = [
        ("receive", None, "receive", 625, 2, None),
        ("receve", "receive", "receive", 125, 3, 625),
        ("recevé", "receve", "receive", 25, 2, 125),
        ("récevé", "recevé", "receive", 5, 1, 25),
        ("recieve", "receve", "receive", 5, 1, 125),
        ("receives", None, "receives", 126, 1, None),
        ("colour", None, "colour", 25, 2, None),
        ("colouR", None, "colouR", 25, 2, None),
        ("colout", "colouR", "colouR", 5, 2, 25),
    ]
    assert_rows(group_spellings(make_word_occurrences(spark, counts)), expected)


@pytest.mark.parametrize(
    "bits_per_word, max_filter_bytes", [(16, 2**20), (1, 2**20), (16, 600)]
)
def test_groups_match_brute_force_with_saturated_or_sharded_filters(
    spark, monkeypatch, bits_per_word, max_filter_bytes
):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé😀", k=rng.choice([1, 2, 3, 4, 5, 6, 7, 9])))
        for _ in range(1500)
    ]
    words += [
        "a" * length + suffix for length in range(61, 67) for suffix in ("", "b", "bé")
    ]
    counts = {word: rng.choice([1, 1, 2, 3, 5, 9, 20, 41]) for word in words}
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", max_filter_bytes)
    result = group_spellings(
        make_word_occurrences(spark, counts), 1, 1, 2, bits_per_word, max_filter_bytes
    )
    assert_rows(result, brute_force.group_spelling_variants(counts, 2))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    words = EncodedWords(pa.array([f"w{n:06}" for n in range(40_000)]))
    layout = BloomFilterLayout.for_counts({7: 10_000}, 16)
    inserted = slice(10_000)
    bits = np.zeros(layout.n_blocks, np.uint64)
    np.bitwise_or.at(
        bits,
        layout.blocks(words.lengths[inserted], words.hashes[inserted]),
        bloom_bit_masks(words.hashes[inserted]),
    )
    positives = BloomFilterShard(layout, 0, bits).positives(words.lengths, words.hashes)
    assert (
        positives[inserted].tolist() == list(range(10_000))
        and len(positives) < 10_000 + 0.01 * 30_000
    )
    assert not len(
        BloomFilterShard(layout, 0, bits).positives(words.lengths + 1, words.hashes)
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    long_word = "x" * 200_000
    rows = [
        *[(1, "ÉLODIE Élodie, élodie 12elodie_", "a")] * 5,
        (1, None, None),
        (None, "", "b"),
        (2, "\0 \n", "b"),
    ]
    rows += [(None, f"{long_word} " * 25 + f"{long_word}y-" * 5, "b")]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "word", "run", "n")}
    )
    expected = [
        (word, None, word, n, 2, None)
        for word, n in [("Élodie", 10), ("élodie", 5), ("elodie", 5)]
    ]
    expected += [
        (long_word, None, long_word, 25, 1, None),
        (f"{long_word}y", long_word, long_word, 5, 1, 25),
    ]
    assert_rows(
        group_spellings(
            extract_word_occurrences(docs_df).withColumn("n", F.lit("mine"))
        ),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    result = group_spellings(extract_word_occurrences(documents(spark, [])))
    assert (result.columns, result.collect()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )
