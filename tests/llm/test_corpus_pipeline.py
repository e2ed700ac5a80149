"""End-to-end tests for the five-stage corpus pipeline. The toxic term is made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentlens.llm.corpus import SCHEMAS, read_documents, materialise
from rentlens.sources.tables import literal_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    random_han_text,
)

FOOTER = "Subscribe to our newsletter"
BENCHMARK_ITEM = random_text("item", 30)
CLEAN, TOXIC = range(150), range(150, 210)
NEAR_COPY, LEAKING, ONLY_FOOTER, EMPTY, LONG = range(300, 305)
MIRRORED = range(400, 414)
UNSPACED = range(500, 512)


def write_input_folder(spark, data_dir, rows):
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(spark, [(0, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run each stage with conflicting column names added to its input and return the outputs by stage name."""
    rows = [(n, f"{random_text(n, 100)}\n{FOOTER}", f"site{n % 3}") for n in CLEAN]
    rows += [
        (n, f"grumblewart {random_text(n, 60)} grumblewart", "site0") for n in TOXIC
    ]
    rows += [
        (NEAR_COPY, replace_random_words(random_text(5, 100), 0, 1), "site1"),
        (LEAKING, f"{random_text('x', 50)} {BENCHMARK_ITEM}", "site1"),
    ]
    rows += [
        (ONLY_FOOTER, FOOTER, "site2"),
        (EMPTY, "", None),
        (LONG, random_text("long", 30_000), "site2"),
    ]
    article = " \n".join(random_text(f"paragraph {n}", 42) for n in range(6))
    rows += [(n, replace_random_words(article, n, 1), "site1") for n in MIRRORED]
    rows += [(n, f"{random_han_text(n, 60)}2024", "site2") for n in UNSPACED]
    rows += [rows[7], (None, None, None)]
    data_dir = write_input_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = read_documents(spark, data_dir)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        extra_columns = {
            column: F.lit("mine")
            for column in (*CONFLICTING_COLUMNS, "score", "contaminated", "epoch")
        }
        docs = results[name] = materialise(
            stage(spark, docs.withColumns(extra_columns), data_dir)
        )
    return results


def test_each_filter_drops_only_expected_documents(stages):
    expected_ids = {
        *CLEAN,
        *TOXIC,
        *MIRRORED,
        *UNSPACED,
        NEAR_COPY,
        LEAKING,
        ONLY_FOOTER,
        EMPTY,
        LONG,
        None,
    }
    for result, dropped_ids in zip(
        stages.values(), [TOXIC, [ONLY_FOOTER], [NEAR_COPY, *MIRRORED[1:]], [LEAKING]]
    ):
        expected_ids -= set(dropped_ids)
        assert result.columns == corpus_pipeline.COLUMNS
        assert set(collect_by_id(result)) == expected_ids
    assert stages["benchmark_decontamination"].count() == len(expected_ids)


def test_line_dedup_keeps_footer_only_in_first_document(stages):
    rows = collect_by_id(stages["line_dedup"])
    assert [
        doc_id for doc_id, row in rows.items() if FOOTER in (row["text"] or "")
    ] == [0]
    assert (rows[1]["text"], rows[1]["n_chars"]) == (
        random_text(1, 100),
        len(random_text(1, 100)),
    )


def test_source_mix_limits_documents_to_two_epochs(stages):
    mixed = stages["source_mix"]
    assert mixed.columns == [*corpus_pipeline.COLUMNS, "epoch"]
    assert {row["epoch"] for row in mixed.collect()} == {0, 1}
    assert set(collect_by_id(mixed)) <= set(
        collect_by_id(stages["benchmark_decontamination"])
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )
