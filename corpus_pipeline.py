"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the data directory, which also contains ``labels`` and
``benchmark``. It returns the columns of ``documents`` and ignores any others. All columns are nullable, null text is
treated as empty, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.corpus import SCHEMAS, read_documents, materialise
from rentlens.llm.decontamination import find_leaks
from rentlens.llm.jaccard_join import deduplicate_by_jaccard
from rentlens.llm.line_templates import TemplateMiningConfig, drop_template_lines
from rentlens.llm.queries import (
    TOXIC_SCORE,
    benchmark_items,
    build_standard_mix,
    fit_standard_toxicity_model,
)
from rentlens.runtime import create_cli_session, interim_stages, release_staged
from rentlens.sources.outputs import publish
from rentlens.sources.tables import column_names

COLUMNS = column_names(SCHEMAS["documents"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Duplicate rows get the same result."""
    scored = fit_standard_toxicity_model(spark, sf_dir).score(docs.select(*COLUMNS))
    return scored.filter(F.col("score") < TOXIC_SCORE).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines matching a recurring template from all but the first document containing it, and update ``n_chars``.

    Texts made up mostly of recurring lines are counted once, so near-duplicates reach the next stage intact and are
    matched there. Documents left without words are dropped; those that never had any are kept. Duplicate rows get the
    same result.
    """
    cleaned = drop_template_lines(
        docs.select(*COLUMNS), TemplateMiningConfig(copy_share=0.5), keep_first=True
    )
    is_changed = F.col("n_dropped_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return (
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Documents without words never match and are kept.
    """
    return deduplicate_by_jaccard(docs.select(*COLUMNS), shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows get the same result."""
    flagged = find_leaks(docs.select(*COLUMNS), benchmark_items(spark, sf_dir))
    return flagged.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the per-source targets of the standard mix, numbering each row's copies in ``epoch``."""
    return build_standard_mix(docs.select(*COLUMNS)).documents()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and read back. Its intermediate tables and the
    previous stage's output are then released, so the directory holds at most two copies of the corpus.
    """
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        with interim_stages() as retain:
            previous_docs, docs = docs, retain(
                materialise(apply_stage(spark, docs, sf_dir))
            )
        release_staged(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and publish the result as ``mix``."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    spark = create_cli_session()
    with publish(spark, arguments.output_dir) as output:
        output.save("mix", run(spark, arguments.data_dir))


if __name__ == "__main__":
    main()
