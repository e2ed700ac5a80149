"""Group the spelling variants in a corpus under their canonical forms.

Joining on every edit of every word would shuffle hundreds of rows per word. Instead, edits are checked map-side against
broadcast Bloom filters of the vocabulary; see :mod:`rentlens.llm.edit_filters`. Only the hits are shuffled, as three
integers each, to an exact join that removes false positives. Filters that exceed the broadcast limit are sent in
chunks, each probed only by words of the relevant lengths.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.batches import Columns, map_batches, map_chunks, apply_text_udf
from rentlens.llm.corpus import materialise, text_or_empty, expand_struct
from rentlens.llm.edit_filters import (
    BLOCK_BITS,
    LAST_SHARD,
    BloomFilterLayout,
    BloomFilterShard,
    EncodedWords,
    bloom_bit_masks,
)
from rentlens.runtime import BROADCAST_BYTES, measure
from rentlens.sources.tables import literal_table

# The ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 6

_BLOOM_HITS_SCHEMA = "hash bigint, place int, other_hash bigint"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lower-cased ``word`` for each maximal run of at least ``min_length`` letters.

    ``letter_pattern`` is a regex character class. Null and empty texts have no words, duplicate rows each count, texts
    are not truncated, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    token = F.col("run")
    lowered_if_ascii = F.when(F.length(token) == F.octet_length(token), F.lower(token))
    word = lowered_if_ascii.otherwise(
        F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    bits_per_word: int = 16,
    max_filter_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    The vocabulary contains the ``word`` values with at least ``min_length`` code points and ``min_count`` rows. Two
    words are neighbours if their Levenshtein distance in code points is 1. A word's form is its most frequent neighbour
    (ties go to the smallest), provided that neighbour is at least ``dominance`` times as frequent; otherwise it is
    null. The root is the last word in the chain of forms. The last two parameters affect only memory and shuffle size.

    Null and empty words are dropped, there is no maximum word length, other columns are ignored, and empty input gives
    an empty result.
    """
    if dominance <= 1 or bits_per_word < 1:
        raise ValueError("dominance must be above 1, and bits_per_word positive")
    words = occurrences.select(F.make_valid_utf8("word").alias("word")).filter(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    hashed = expand_struct(
        word_counts,
        apply_text_udf(
            lambda batch: [EncodedWords(batch).hashes], "hash bigint", F.col("word")
        ),
    )
    vocabulary = materialise(
        hashed.withColumn(
            "shard", F.least(F.length("word"), F.lit(LAST_SHARD)).cast("bigint")
        )
    )

    most_frequent = F.min(
        F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    )
    pairs = _verify_near_pairs(
        vocabulary, _find_bloom_hits(vocabulary, bits_per_word, max_filter_bytes)
    )
    neighbour_stats = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    has_dominant_neighbour = F.col("best.other_n") >= dominance * F.col("n")
    word_forms = materialise(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(has_dominant_neighbour, F.col("best.other")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_dominant_neighbour, F.col("best.other_n")).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _find_bloom_hits(
    vocabulary: DataFrame, bits_per_word: int, max_filter_bytes: int
) -> DataFrame:
    """Return the word's ``hash``, the edit position (``place``) and the edited ``other_hash`` for each filter hit."""
    layout = BloomFilterLayout.for_counts(
        dict(vocabulary.groupBy("shard").count().collect()), bits_per_word
    )
    letters = vocabulary.select(
        F.explode(F.array_distinct(F.split("word", "")))
    ).distinct()
    alphabet = sorted(ord(letter) for (letter,) in letters.collect())
    max_blocks = max(8 * max_filter_bytes // BLOCK_BITS, 1)
    block_ranges = (
        range(layout.n_blocks)[start : start + max_blocks]
        for start in range(0, layout.n_blocks, max_blocks)
    )
    hit_dfs = [
        _probe_filters(
            vocabulary, _build_filters(vocabulary, layout, block_range), alphabet
        )
        for block_range in block_ranges
    ]
    return (
        reduce(DataFrame.union, hit_dfs)
        if hit_dfs
        else literal_table(vocabulary.sparkSession, [], _BLOOM_HITS_SCHEMA)
    )


def _build_filters(
    vocabulary: DataFrame, layout: BloomFilterLayout, block_range: range
) -> BloomFilterShard:
    def compute_block_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            yield layout.blocks(
                batch["shard"].to_numpy(), hashes
            ) - block_range.start, bloom_bit_masks(hashes)

    shard_words = vocabulary.filter(
        F.col("shard").between(
            layout.shard_of(block_range[0]), layout.shard_of(block_range[-1])
        )
    )
    block_masks = map_batches(
        shard_words.select("shard", "hash"),
        compute_block_masks,
        "block bigint, bits bigint",
    )
    blocks = (
        block_masks.filter(F.col("block").between(0, len(block_range) - 1))
        .groupBy("block")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bits = np.zeros(len(block_range), np.int64)
    bits[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return BloomFilterShard(layout, block_range.start, bits.view(np.uint64))


def _probe_filters(
    vocabulary: DataFrame, filters: BloomFilterShard, alphabet: Sequence[int]
) -> DataFrame:
    min_shard, max_shard = (
        filters.layout.shard_of(filters.first + offset)
        for offset in (0, len(filters.bits) - 1)
    )
    broadcast_filters = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(rows: pa.RecordBatch) -> Iterator[Columns]:
        words = EncodedWords(rows["word"])
        hit_batches = []
        for edits in words.edits(alphabet):
            hit_indices = broadcast_filters.value.positives(edits.lengths, edits.hashes)
            hit_batches.append(
                (
                    words.hashes[edits.words[hit_indices]],
                    edits.places[hit_indices],
                    edits.hashes[hit_indices],
                )
            )
        yield [np.concatenate(column) for column in zip(*hit_batches)]

    query_words = vocabulary.filter(
        F.col("shard").between(min_shard, max_shard + 1)
    ).select("word")
    hits = materialise(map_chunks(query_words, probe, _BLOOM_HITS_SCHEMA, "word"))
    broadcast_filters.destroy()
    return hits


def _verify_near_pairs(vocabulary: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``word``, ``other`` and ``other_n`` for all pairs at edit distance 1, in both directions.

    Pairs are verified on the strings, so hash collisions cannot cause false matches.
    """
    word, other = F.col("word"), F.col("other")
    word_remainder, other_remainder = (
        F.overlay(column, F.lit(""), F.col("place") + 1, 1) for column in (word, other)
    )
    is_substitution = (
        (word < other)
        & (F.length(word) == F.length(other))
        & (word_remainder == other_remainder)
    )
    other_words = vocabulary.select("hash", "word", "n").toDF(
        "other_hash", "other", "other_n"
    )
    pairs = (
        hits.join(other_words, "other_hash")
        .distinct()
        .join(vocabulary, "hash")
        .filter((word_remainder == other) | is_substitution)
    )
    forward_pair = F.struct("word", "other", "other_n")
    reverse_pair = F.struct(
        other.alias("word"), word.alias("other"), F.col("n").alias("other_n")
    )
    return pairs.select(F.inline(F.array(forward_pair, reverse_pair)))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Each iteration doubles the number of hops. Counts strictly increase along a chain, so there are no cycles.
    """
    roots = measure(
        word_forms.filter(F.isnotnull("form")).select(
            "word", F.col("form").alias("root")
        )
    )
    while True:
        next_hops = roots.frame.join(
            roots.join_side().toDF("root", "next"), "root", "left"
        )
        if next_hops.filter(F.isnotnull("next")).isEmpty():
            return roots.join_side()
        roots = measure(
            next_hops.select("word", F.coalesce("next", "root").alias("root"))
        )
