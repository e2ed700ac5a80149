"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from rentlens.llm.corpus import SCHEMAS
from rentlens.sources.tables import literal_table

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "findings",
    "record",
    "plan",
    "doc_order",
    "text_hash",
    "size",
    "start",
    "count",
    "label",
    "node",
    "a.b",
)


def random_text(seed, n_words):
    """Generate random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "su", "té", "ob", "zy", "ü", "ga", "pe", "wi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def random_han_text(seed, n_characters):
    """Generate a string of random Han characters."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5200), k=n_characters))
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng.random(), 2).replace(" ", "")
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    tuples = [
        (*row, "web") if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text, source, *_ in tuples
    ]
    return literal_table(spark, records, SCHEMAS["documents"]).repartition(3)


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def read_column(data_dir, table, column):
    """Read one column of a Parquet table into a dict keyed by doc_id."""
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["doc_id", column]
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))
