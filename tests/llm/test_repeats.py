"""Tests for suffix-array and substring deduplication and their underlying index structures."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import burrows_wheeler
from rentlens.llm.substring_dedup import remove_repeated_passages
from rentlens.llm.suffix_automaton import SuffixAutomaton
from rentlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
)


def make_repetitive_texts():
    rng = random.Random(1)
    passage = random_text("passage", 60)
    line = random_text("line", 11)
    texts = [
        None,
        "",
        " \n",
        "short",
        passage,
        passage,
        passage.replace(" ", "\n\t"),
        replace_random_words(passage, 1, 1),
    ]
    texts += [
        "a" * 250,
        "ab" * 200,
        "é" * 120 + "è",
        "word " * 80,
        "x y " * 50,
        f"{passage} and {passage}",
    ]
    texts += [
        f"{random_text(n, 40)} {line} {random_text(-n - 1, rng.choice([0, 3, 40]))}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(n % 3, 40)} {line} {random_text(100 + n, 40)}" for n in range(6)
    ]
    texts += [" ".join(rng.choices("ab", weights=[12, 1], k=300)) for _ in range(6)]
    rng.shuffle(texts)
    return texts


def outcome(df):
    return {
        doc_id: ([tuple(span) for span in row["spans"]], row["kept"])
        for doc_id, row in collect_by_id(df).items()
    }


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=200), st.integers(1, 40))
def test_interval_expansion_computes_capped_lcp(values, limit):
    suffixes, bwt = burrows_wheeler.transform(np.array(values, np.uint8), limit)
    prefixes = [bytes(values[start : start + limit]) for start in suffixes]
    assert prefixes == sorted(
        bytes(values[start : start + limit]) for start in range(len(values) + 1)
    )
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert burrows_wheeler.compute_capped_lcp(bwt, limit).tolist() == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 2)),
        max_size=5,
    ),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_matching_statistics_return_longest_repeated_substring_lengths(passages, words):
    def count_occurrences(ngram):
        return sum(
            copies * brute_force.windows(passage, len(ngram)).count(ngram)
            for passage, copies in passages
        )

    ends = range(1, len(words) + 1)
    expected = [
        max(
            [
                0,
                *(
                    n
                    for n in range(1, end + 1)
                    if count_occurrences(words[end - n : end]) > 1
                ),
            ]
        )
        for end in ends
    ]
    assert SuffixAutomaton(passages).matching_statistics(words) == expected


@pytest.mark.parametrize(
    ("min_bytes", "max_per_anchor"), [(100, 4096), (100, 2), (7, 5)]
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, max_per_anchor):
    texts = make_repetitive_texts()
    result = remove_repeated_bytes(documents(spark, texts), min_bytes, max_per_anchor)
    assert outcome(result) == brute_force.without_repeated_bytes(
        dict(enumerate(texts)), min_bytes
    )


@pytest.mark.parametrize(
    ("min_words", "route"),
    [
        (35, {}),
        (35, {"max_broadcast_words": 0, "max_per_anchor": 2}),
        (3, {"max_broadcast_words": 0}),
    ],
)
def test_repeated_passages_match_brute_force_on_every_execution_path(
    spark, min_words, route
):
    texts = make_repetitive_texts()
    result = remove_repeated_passages(documents(spark, texts), min_words, **route)
    assert outcome(result) == brute_force.without_repeated_passages(
        dict(enumerate(texts)), min_words
    )


def test_removes_repeats_of_at_least_min_bytes_except_from_lowest_id(spark):
    long_text, short_text, split_text = (
        random_text(n, 60).encode("ascii", "ignore").decode() for n in range(3)
    )
    rows = [
        (None, f"<{long_text[:100]}>"),
        (9, f"({long_text[:100]})"),
        (-4, long_text[:100]),
        (-4, long_text[:100]),
    ]
    rows += [
        (1, f"<{short_text[:99]}>"),
        (2, f"({short_text[:99]})"),
        (3, split_text[:60]),
        (4, split_text[60:120]),
        (5, split_text[:120]),
    ]
    result = remove_repeated_bytes(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {row["doc_id"]: row["kept"] for row in result if row["n_removed"]} == {
        None: b"<>",
        9: b"()",
    }


def test_removes_all_passage_occurrences_but_counts_duplicate_rows_once(spark):
    long_passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    unique_text = random_text(3, 50)
    rows = [
        (None, f"a {long_passage} b"),
        (1, f"c {long_passage} d"),
        (2, f"e {short_passage}"),
        (3, f"f {short_passage}"),
        (4, unique_text),
        (4, unique_text),
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {row["doc_id"]: row["kept"] for row in result if row["n_removed"]} == {
        None: "a b",
        1: "c d",
    }


def test_detects_repeat_at_end_of_very_long_text(spark):
    passage = random_text("far", 40)
    texts = [f"{passage} {random_text('filler', 550_000)} {passage}"]
    (byte_result,) = remove_repeated_bytes(documents(spark, texts)).collect()
    assert byte_result["kept"] == texts[0].removesuffix(passage).encode()
    (passage_result,) = remove_repeated_passages(documents(spark, texts)).collect()
    assert [tuple(span) for span in passage_result["spans"]] == [
        (0, 40),
        (550_040, 550_080),
    ]
