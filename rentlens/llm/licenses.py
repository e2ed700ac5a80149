"""Detect licence notices using n-gram matching and diagonal voting.

Word n-grams from each text are joined to template n-grams on their hash. Each hit votes for a diagonal, defined as the
text position minus the template position. All hits for a verbatim notice fall on one diagonal. Each inserted or deleted
word shifts later hits to an adjacent one, so nearby diagonals are merged. The merged span is then verified: its hits
must match the template's words, appear in template order and meet the minimum coverage.

Templates are configurable and are broadcast. Only the hits are shuffled, never the texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import KEY, key_columns, select_keyed_texts, text_or_empty
from rentlens.llm.license_templates import TEMPLATES, LicenseTemplate
from rentlens.sources.tables import literal_table

LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPANS_SCHEMA = "array<struct<first_word: int, last_word: int, template: int, label: string, coverage: double>>"

# Caps the broadcast at about 100 MB, enough for the full texts of a few hundred licences.
MAX_TEMPLATE_GRAMS = 1_000_000

# Equivalent of LICENSE_WORD for text in which A-Z has not been lower-cased.
_CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return doc_id, n_words, verified licence ``spans``, their sorted distinct ``labels`` and a ``score`` per row.

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z lower-cased. Each span holds the
    zero-based positions of its first and last words, its template's index in ``templates``, the label and the fraction
    of the template covered. The score is the maximum coverage. Diagonals up to ``max_shift`` apart are merged.

    Null and empty texts have no words or spans and score 0. Duplicate rows get the same result, ids may be null or
    non-unique, other columns are ignored, and empty input produces an empty result.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(
        docs.sparkSession, templates, gram_words
    )
    hits = _extract_text_ngrams(docs, ngram_sizes, gram_words).join(
        F.broadcast(template_ngrams), "gram_hash"
    )
    is_exact_match = F.array_join(
        F.slice("words", F.col("position") + 1, F.col("k")), " "
    ) == F.col("gram")
    spans = _filter_by_coverage(
        _merge_diagonals(hits.filter(is_exact_match), max_shift)
    )
    span = F.struct("first_word", "last_word", "template", "label", "coverage")
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(span)).alias("spans")
    )

    n_words = F.regexp_count(text_or_empty(), F.lit(_CASED_WORD)).cast("bigint")
    joined = docs.select("doc_id", *key_columns(), n_words.alias("n_words")).join(
        spans_by_doc, KEY, "left"
    )
    all_spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    return joined.select(
        "doc_id",
        "n_words",
        all_spans.alias("spans"),
        F.array_sort(F.array_distinct(all_spans["label"])).alias("labels"),
        F.coalesce(F.array_max(all_spans["coverage"]), F.lit(0.0)).alias("score"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams and the sizes in use. A template shorter than ``gram_words`` is a single n-gram."""
    rows, ngram_sizes = [], {gram_words}
    for template_index, template in enumerate(templates):
        words = re.findall(LICENSE_WORD, template.text.translate(_TO_LOWER))
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        size = min(gram_words, len(words))
        ngram_sizes.add(size)
        metadata = (
            template_index,
            template.label,
            len(words),
            float(template.min_coverage),
            size,
        )
        rows += [
            (*metadata, offset, " ".join(words[offset : offset + size]))
            for offset in range(len(words) - size + 1)
        ]
    if len(rows) > MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_GRAMS} words; scan for them in several groups"
        )
    schema = "template int, label string, length int, min_coverage double, k int, offset int, gram string"
    gram_hash = F.xxhash64(*(F.get(F.split("gram", " "), i) for i in range(gram_words)))
    return literal_table(spark, rows, schema).withColumn(
        "gram_hash", gram_hash
    ), sorted(ngram_sizes)


def _extract_text_ngrams(
    docs: DataFrame, ngram_sizes: list[int], gram_words: int
) -> DataFrame:
    """Return one row per word position and n-gram size.

    Whole-stage codegen fuses everything up to the join into one loop, so ``words`` is not copied per row.
    """
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.explode(
        F.array(F.regexp_extract_all(lowercase_text, F.lit(LICENSE_WORD), 0))
    )
    position, size = F.col("position"), F.col("size")
    ngram_tokens = [
        F.when(size > i, F.get("words", position + i)) for i in range(gram_words)
    ]
    return (
        select_keyed_texts(docs)
        .select(*KEY, words.alias("words"))
        .select(*KEY, "words", F.explode(F.lit(ngram_sizes)).alias("size"))
        .filter(F.size("words") >= size)
        .select(
            *KEY,
            "words",
            "size",
            F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("position"),
        )
        .select(*KEY, position, "words", F.xxhash64(*ngram_tokens).alias("gram_hash"))
    )


def _merge_diagonals(hits: DataFrame, max_shift: int) -> DataFrame:
    """Merge ``hits`` on nearby diagonals into runs, in text order. Diagonals of exact phrases are never merged."""
    group_keys = [*KEY, "template", "label", "length", "min_coverage", "k"]
    diagonal = F.col("diagonal")
    hits_by_diagonal = hits.groupBy(
        *group_keys, (F.col("position") - F.col("offset")).alias("diagonal")
    ).agg(F.collect_set(F.struct("position", "offset")).alias("hits"))
    window = Window.partitionBy(*group_keys).orderBy(diagonal)
    is_neighbour = (F.col("min_coverage") < 1) & (
        diagonal - F.lag(diagonal).over(window) <= max_shift
    )
    return (
        hits_by_diagonal.withColumn("starts_run", F.when(is_neighbour, 0).otherwise(1))
        .withColumn("run", F.sum("starts_run").over(window))
        .groupBy(*group_keys, "run")
        .agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _filter_by_coverage(runs: DataFrame) -> DataFrame:
    """Chain the hits that advance in both the text and the template, and keep runs that meet ``min_coverage``."""
    k, first_hit = F.col("k"), F.col("hits")[0]

    def make_chain_state(hit: Column, covered: Column) -> Column:
        return F.struct(
            hit["position"].alias("position"),
            hit["offset"].alias("offset"),
            covered.alias("covered"),
        )

    def extend_chain(acc: Column, hit: Column) -> Column:
        gain = F.least(
            k, hit["position"] - acc["position"], hit["offset"] - acc["offset"]
        )
        return F.when(gain > 0, make_chain_state(hit, acc["covered"] + gain)).otherwise(
            acc
        )

    span_columns = {
        "first_word": first_hit["position"],
        "last_word": F.col("chain.position") + k - 1,
        "coverage": F.col("chain.covered") / F.col("length"),
    }
    chained = runs.withColumn(
        "chain", F.aggregate("hits", make_chain_state(first_hit, k), extend_chain)
    )
    return chained.withColumns(span_columns).filter(
        F.col("coverage") >= F.col("min_coverage")
    )
