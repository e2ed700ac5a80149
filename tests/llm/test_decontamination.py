"""Tests for block-max WAND retrieval and benchmark leak verification."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rentlens.llm.arrays import RaggedArray, lengths_to_offsets
from rentlens.llm.bm25_index import Bm25Index
from rentlens.llm.decontamination import find_leaks, split_questions_and_answers
from rentlens.sources.tables import literal_table
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    random_han_text,
)
from tests.support import physical_plan

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.11, 0.42, 0.93])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = random.Random(block_size)

    def sample_terms(max_terms):
        return rng.choices(
            range(80),
            [1 / (term + 1) for term in range(80)],
            k=rng.randint(1, max_terms),
        )

    entries = [sample_terms(20) for _ in range(150)]
    queries = [set(sample_terms(60)) for _ in range(60)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def score(query, entry):
        saturation = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        return sum(
            idf[term] * n * 2.2 / (n + saturation)
            for term, n in Counter(entry).items()
            if term in query
        )

    scores = {
        (q, e): score(query, entry) / score(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    ragged = RaggedArray(
        np.concatenate(entries).astype(np.uint64),
        lengths_to_offsets(np.array(list(map(len, entries)))),
    )
    index = Bm25Index(ragged, block_size=block_size)
    query_ids, terms = np.array(
        [
            (q, term)
            for q, query in enumerate(queries)
            for term in query
            if term in doc_freq
        ]
    ).T
    hits = index.search(
        query_ids, index.term_numbers(terms.astype(np.uint64)), threshold
    )
    expected = {pair: value for pair, value in scores.items() if value >= threshold}
    assert len(hits) == len(expected) > 0
    assert {(q, e): value for q, e, value in hits} == pytest.approx(expected)


@pytest.mark.parametrize("max_shard_bytes", [10**6, 1500])
def test_detects_leaks_at_any_position_without_flagging_clean_texts(
    spark, max_shard_bytes
):
    question = random_text("q", 30)
    answer = random_text("a", 15)
    long_item = random_text("long", 400)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_item, None),
        (3, "Why is the sky blue?", "Light"),
    ]
    items += [
        (4, "Yes", "no"),
        (5, None, None),
        (None, random_text("nameless", 20), ""),
    ]
    cases = [
        (f"{random_text(0, 100)} {question} {answer} {random_text(1, 100)}", [1]),
        (f"{random_text(2, 100_000)} {question}", [1]),
        (f"“{answer.upper().replace(' ', '!! ')}”", [1]),
        (replace_random_words(f"{question} {answer}", 0, 3), [1]),
        (f"{random_text(3, 37)} {long_item} why is the sky blue: light", [2, 3]),
        (random_text("nameless", 20), [None]),
        (random_text("q", 13), [1]),
        (random_text("q", 12), []),
        (" ".join(sorted(question.split())), []),
        (f"{random_text('q', 8)} {random_text(4, 50)} yes no", []),
        ("", []),
        (None, []),
    ]
    docs = documents(spark, [text for text, _ in cases])
    result = collect_by_id(
        find_leaks(
            docs,
            literal_table(spark, items, ITEM_SCHEMA),
            max_shard_bytes=max_shard_bytes,
        )
    )
    for doc_id, (_, expected) in enumerate(cases):
        assert [leak["item_id"] for leak in result[doc_id]["leaks"]] == expected
        assert result[doc_id]["contaminated"] == bool(expected)
    assert [tuple(result[doc_id]["leaks"][0]) for doc_id in range(3)] == [
        (1, 1, 1, 1),
        (1, 1, 1, 0),
        (1, 1, 0, 1),
    ]


@pytest.mark.parametrize("n_quoted", [12, 13, 25])
def test_detects_quotes_at_every_offset_of_long_items(spark, n_quoted):
    # Synthetic items. A shared instruction and a repeated phrase produce quotes with a low weight within their item.
    texts = [random_text(n_words, n_words) for n_words in (65, 66, 129, 400)]
    texts += [
        f"{random_text('instruction', 13)} first{n} {random_text(n, 40)}"
        for n in range(8)
    ]
    texts += [f"{random_text('verse', 30)} {'tra la ' * 7}{random_text('end', 20)}"]
    items = [text.split() for text in texts]
    quotes = [
        words[start : start + n_quoted]
        for words in items
        for start in range(len(words) - n_quoted + 1)
    ]

    def iter_ngrams(words):
        return zip(words, words[1:], words[2:], words[3:])

    def is_quoted(words, quote_ngrams):
        covered = {
            start + offset
            for start, ngram in enumerate(iter_ngrams(words))
            if ngram in quote_ngrams
            for offset in range(4)
        }
        return any(covered.issuperset(range(start, start + 13)) for start in covered)

    expected = [
        [
            n
            for n, words in enumerate(items)
            if is_quoted(words, set(iter_ngrams(quote)))
        ]
        for quote in quotes
    ]
    assert all(expected) == (n_quoted >= 13)
    docs = documents(
        spark,
        [
            f"{'filler ' * (n % 150)}{' '.join(quote)} filler"
            for n, quote in enumerate(quotes)
        ],
    )
    result = collect_by_id(
        find_leaks(
            docs,
            literal_table(
                spark, [(n, text, None) for n, text in enumerate(texts)], ITEM_SCHEMA
            ),
        )
    )
    assert [
        [leak["item_id"] for leak in result[n]["leaks"]] for n in range(len(quotes))
    ] == expected


def test_sharding_preserves_results_and_batches_shards_in_one_pass(spark):
    rows = [
        (
            n,
            f"{random_text('instruction', n % 9)} {random_text(n, 12 + n)}",
            random_text(-n, n % 15),
        )
        for n in range(30)
    ]
    texts = [
        replace_random_words(f"{question} {answer}", n, n % 3)
        for n, question, answer in rows
    ] + [random_text("clean", 80)]
    docs = documents(spark, texts)
    items = literal_table(spark, rows, ITEM_SCHEMA)
    expected = collect_by_id(find_leaks(docs, items))
    assert len({leak.score for row in expected.values() for leak in row.leaks}) > 10

    single_pass_df = find_leaks(docs, items, max_shard_bytes=900)
    assert (
        physical_plan(single_pass_df).count("ArrowEvalPython") == 1
        and not single_pass_df.inputFiles()
    )
    assert collect_by_id(single_pass_df) == expected
    assert (
        collect_by_id(
            find_leaks(docs, items, max_shard_bytes=2000, max_pass_bytes=4000)
        )
        == expected
    )


def test_detects_items_in_unspaced_scripts_and_logs_short_items(spark, caplog):
    item = random_han_text("item", 78)
    texts = [
        item,
        f"{random_han_text(0, 300)}「{item[:40]}，{item[40:]}」{random_han_text(1, 9)}",
        random_han_text(2, 500),
        item[:9],
    ]
    items = literal_table(
        spark, [(1, item, None), (2, "Yes", "no"), (3, None, None)], ITEM_SCHEMA
    )
    assert set(
        collect_by_id(find_leaks(documents(spark, texts), items).filter("contaminated"))
    ) == {0, 1}
    assert "2 benchmark items have fewer than 4 words" in caplog.text


def test_run_below_threshold_is_retrieved_with_its_actual_score():
    index = Bm25Index(
        RaggedArray(np.arange(64, dtype=np.uint64), np.array([0, 64])),
        run_terms=12,
        run_score=0.2,
    )
    assert index.search(np.zeros(12, np.int64), np.arange(12), 0.2) == [
        (0, 0, pytest.approx(12 / 64))
    ]
    assert index.search(np.zeros(11, np.int64), np.arange(11), 0.2) == []


def test_empty_benchmark_yields_no_leaks(spark):
    (row,) = find_leaks(
        documents(spark, [random_text(0, 50)]), literal_table(spark, [], ITEM_SCHEMA)
    ).collect()
    assert not row["contaminated"]


def test_split_uses_last_sentence_as_answer(spark):
    texts = [(0, "One. Two?\nThree. "), (1, "Alone."), (2, None)]
    result = split_questions_and_answers(
        literal_table(spark, texts, "item_id bigint, text string")
    ).collect()
    assert [tuple(row) for row in result] == [
        (0, "One. Two?\n", "Three. "),
        (1, "Alone.", ""),
        (2, None, None),
    ]
