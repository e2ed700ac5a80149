"""Tests for corpus queries on the sample tables, checked against SQL, brute-force results or labels."""

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from rentlens.llm import queries, queries_sql
from rentlens.llm.__main__ import main
from rentlens.sources.outputs import published
from tests.llm import brute_force
from tests.llm.support import collect_by_id, read_column


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column(sample_dir, "documents", "text")


def columns(df, *names):
    return {
        doc_id: tuple(row[name] for name in names)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("name", ["ngram_jaccard_join", "substring_dedup"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, sample_dir)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = {}
    for doc_id, (spans, retained_bytes) in brute_force.without_repeated_bytes(
        texts, 100
    ).items():
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(retained_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    result = queries.suffix_array_dedup(spark, sample_dir)
    assert columns(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_quality_rules(spark, sample_dir, texts):
    result = queries.quality_rules(spark, sample_dir)
    actual = columns(
        result, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert actual == {
        doc_id: brute_force.compute_text_statistics(text)
        for doc_id, text in texts.items()
    }
    predictions = collect_by_id(result.filter("NOT base_failed"))
    labels = read_column(sample_dir, "labels", "quality")
    agreement = [
        row["kept"] == labels[doc_id]
        for doc_id, row in predictions.items()
        if labels.get(doc_id) is not None
    ]
    assert sum(agreement) / len(agreement) > 0.97


def test_license_scan_from_the_command_line(spark, sample_dir, texts, tmp_path):
    main(["license_scan", sample_dir, str(tmp_path)])
    result = published(spark, str(tmp_path)).load("license_scan")
    actual = columns(
        result, "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert actual == {
        doc_id: brute_force.detect_base_licenses(text) for doc_id, text in texts.items()
    }


def test_personal_data(spark, sample_dir, texts):
    expected = {}
    for doc_id, text in texts.items():
        spans = brute_force.detect_base_personal_data(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
    result = queries.personal_data(spark, sample_dir)
    assert (
        columns(result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
        == expected
    )


def test_benchmark_decontamination(spark, sample_dir, texts):
    def normalize(text):
        return "".join(filter(str.isalpha, (text or "").casefold()))

    items = [
        normalize(text)
        for (text,) in duckdb.sql(
            f"SELECT text FROM '{sample_dir}/benchmark.parquet'"
        ).fetchall()
    ]
    normalized_texts = {doc_id: normalize(text) for doc_id, text in texts.items()}
    contaminated_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    assert (
        set(
            collect_by_id(
                queries.benchmark_decontamination(spark, sample_dir).filter(
                    "contaminated"
                )
            )
        )
        == contaminated_ids
    )


def test_toxicity_on_held_out_labels(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "toxic")
    held_out = queries.toxicity(spark, sample_dir).filter("held_out")
    pairs = [
        (labels.get(doc_id), row["predicted"])
        for doc_id, row in collect_by_id(held_out).items()
    ]
    assert pairs.count((0, 1)) <= 0.02 * pairs.count((0, 0))
    assert pairs.count((1, 1)) > 2 * pairs.count((1, 0))


def test_toxicity_ranks_documents_with_few_positive_labels(spark, sample_dir):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert (
        queries.toxicity(spark, smallest_sample_dir).select("score").distinct().count()
        > 100
    )


def test_line_dedup_drops_common_lines_with_few_false_positives(
    spark, sample_dir, texts
):
    texts_by_line = {}
    for text in filter(None, texts.values()):
        for line in filter(brute_force.words, text.split("\n")):
            texts_by_line.setdefault(line, set()).add(text)
    retained = {
        line
        for row in queries.line_dedup(spark, sample_dir).collect()
        for line in (row["text"] or "").split("\n")
    }
    common = {
        line
        for line, matching_texts in texts_by_line.items()
        if len(matching_texts) >= 10
    }
    dropped = set(texts_by_line) - retained
    assert common and common <= dropped
    assert len(dropped - common) <= 0.001 * len(texts_by_line)


def test_line_dedup_matches_brute_force(spark, sample_dir, texts):
    dropped = brute_force.line_templates(texts, depth=2, min_docs=10, similarity=0.5)
    expected = {
        doc_id: (
            text
            and "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in dropped
            ),
        )
        for doc_id, text in texts.items()
    }
    assert columns(queries.line_dedup(spark, sample_dir), "text") == expected


def test_source_mix_samples_one_and_a_half_times_corpus_size(spark, sample_dir, texts):
    rows = collect_by_id(queries.source_mix(spark, sample_dir))
    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()}
    assert {doc_id: row["size"] for doc_id, row in rows.items()} == sizes
    assert sum(row["taken"] for row in rows.values()) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.01
    )


def test_simhash_dedup(spark, sample_dir, texts):
    fingerprints = {
        doc_id: brute_force.simhash(text, 4) for doc_id, text in texts.items()
    }
    components = brute_force.find_hamming_components(fingerprints, 4)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }
    assert (
        columns(queries.simhash_dedup(spark, sample_dir), "fingerprint", "component_id")
        == expected
    )


def test_inclusion_proofs(spark, sample_dir):
    rows = duckdb.sql(
        f"SELECT doc_id, source, lang, n_chars, text FROM '{sample_dir}/documents.parquet'"
    ).fetchall()
    expected = {row[0]: row for row in brute_force.build_merkle_proofs(rows, 3)}
    assert collect_by_id(queries.inclusion_proofs(spark, sample_dir)) == expected


def test_spelling_variants(spark, sample_dir, texts):
    counts = Counter(
        word
        for text in texts.values()
        for word in brute_force.tokenize_words(text)
        if len(word) >= 6
    )
    expected = brute_force.group_spelling_variants(
        {word: n for word, n in counts.items() if n >= 5}, 5
    )
    assert sorted(
        map(tuple, queries.spelling_variants(spark, sample_dir).collect())
    ) == sorted(expected)
