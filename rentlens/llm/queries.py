"""Report queries that run each corpus operator on a data directory's full ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.corpus import read_corpus_table, read_documents
from rentlens.llm.decontamination import find_leaks, split_questions_and_answers
from rentlens.llm.jaccard_join import jaccard_groups
from rentlens.llm.license_templates import BASE_PHRASES
from rentlens.llm.licenses import scan_licenses
from rentlens.llm.line_templates import drop_template_lines
from rentlens.llm.merkle import build_manifest
from rentlens.llm.mixing import SourceMix
from rentlens.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from rentlens.llm.quality import score_quality
from rentlens.llm.simhash import simhash_groups
from rentlens.llm.spelling import group_spellings, extract_word_occurrences
from rentlens.llm.substring_dedup import remove_repeated_passages
from rentlens.llm.suffix_dedup import remove_repeated_bytes
from rentlens.llm.toxicity import ToxicityModel, fit_toxicity

TOXIC_SCORE = 0.7


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for evaluation. False for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents and labels in ``data_dir``, excluding held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items in ``data_dir``, split into questions and answers."""
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with cyclic source weights 3, 1, 2, a budget of 1.5 times the corpus and at most 2 epochs per source."""
    return SourceMix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and report each document's line counts and remaining text."""
    return drop_template_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped_lines", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text statistics, filter result and probability of being good."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "p_good"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 4-word shingle count, component (minimum id) and degree at 85% Jaccard similarity."""
    components = jaccard_groups(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items, and their maximum score and overlaps."""
    return find_leaks(
        read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(F.array_max(f"leaks.{metric}"), F.lit(0.0)).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier, and report per-document byte and span counts and a hash of the rest."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document positions and labels of the three base phrases, all detected labels and the best coverage."""
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(base_spans["first_word"]).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 35-word sequences, and report per-document word counts and a hash of the rest."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's holdout flag, toxicity probability and predicted label."""
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    scored = fit_standard_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a hash of the email, IP, card and phone spans, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, source size and target, and sampled words and copies in the standard mix."""
    allocation = build_standard_mix(read_documents(spark, data_dir)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 4-word shingles and its connected component at Hamming distance up to 4."""
    components = simhash_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's digest, its source and dataset digests, and its Merkle inclusion proof."""
    return build_manifest(read_documents(spark, data_dir)).proofs()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each long, recurring word's count, neighbours at edit distance 1 and candidate canonical spelling."""
    return group_spellings(extract_word_occurrences(read_documents(spark, data_dir)))


REPORTS = (
    line_dedup,
    quality_rules,
    ngram_jaccard_join,
    benchmark_decontamination,
    suffix_array_dedup,
    license_scan,
    substring_dedup,
    toxicity,
    personal_data,
    source_mix,
    simhash_dedup,
    inclusion_proofs,
    spelling_variants,
)
