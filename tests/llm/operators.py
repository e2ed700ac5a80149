"""Corpus operators wrapped to take only a documents DataFrame, plus a sample text that exercises all of them."""

from rentlens.llm.decontamination import find_leaks
from rentlens.llm.jaccard_join import jaccard_groups
from rentlens.llm.licenses import scan_licenses
from rentlens.llm.line_templates import TemplateMiningConfig, drop_template_lines
from rentlens.llm.merkle import build_manifest
from rentlens.llm.mixing import SourceMix
from rentlens.llm.personal_data import find_personal_data
from rentlens.llm.quality import score_quality
from rentlens.llm.simhash import simhash_groups
from rentlens.llm.substring_dedup import remove_repeated_passages
from rentlens.llm.suffix_dedup import remove_repeated_bytes
from rentlens.llm.toxicity import fit_toxicity
from rentlens.sources.tables import literal_table
from tests.llm.support import random_text

# The email address is fictitious.
TEXT = f"{random_text(0, 60)}\nAll rights reserved.\nWrite to a@b.ch"


def leaks(docs):
    schema = "item_id bigint, question string, answer string"
    return find_leaks(
        docs, literal_table(docs.sparkSession, [(0, random_text(0, 30), None)], schema)
    )


def toxicity(docs):
    labels = literal_table(
        docs.sparkSession, [(1, 1), (3, 0)], "doc_id bigint, toxic int"
    )
    return fit_toxicity(docs, labels).score(docs)


# Name -> (operator, one of the columns it adds, whether it passes other input columns through).
OPERATORS = {
    "line_templates": (
        lambda docs: drop_template_lines(docs, TemplateMiningConfig(min_docs=2)),
        "n_lines",
        True,
    ),
    "quality": (score_quality, "kept", False),
    "jaccard_join": (jaccard_groups, "n_links", False),
    "decontamination": (leaks, "leaks", True),
    "suffix_dedup": (remove_repeated_bytes, "kept", True),
    "licenses": (scan_licenses, "spans", False),
    "substring_dedup": (remove_repeated_passages, "kept", True),
    "toxicity": (toxicity, "score", True),
    "personal_data": (find_personal_data, "spans", True),
    "mixing": (lambda docs: SourceMix(docs, (1,)).documents(), "epoch", True),
    "simhash": (simhash_groups, "fingerprint", False),
    "merkle": (lambda docs: build_manifest(docs).verify(docs), "verified", False),
}
