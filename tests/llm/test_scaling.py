"""Tests for the execution paths that corpus operators use on large inputs."""

import re

import pytest

from rentlens import runtime
from rentlens.llm import corpus
from tests.llm.operators import OPERATORS, TEXT
from tests.llm.support import documents, replace_random_words, random_text
from tests.support import physical_plan, spark_settings

TEXTS = [
    TEXT,
    TEXT,
    None,
    *(replace_random_words(TEXT, n, 1) for n in range(12)),
    *(random_text(n, 50) for n in range(12)),
]


@pytest.mark.parametrize(
    "name",
    ["line_templates", "jaccard_join", "toxicity", "mixing", "simhash", "merkle"],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, monkeypatch, name):
    operator = OPERATORS[name][0]
    docs = documents(spark, TEXTS)
    expected = sorted(map(repr, operator(docs).collect()))
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(map(repr, operator(docs).collect())) == expected


@pytest.mark.parametrize(
    "name",
    ["line_templates", "quality", "licenses", "personal_data", "mixing", "merkle"],
)
def test_plans_contain_no_python_udfs_or_cross_joins(spark, monkeypatch, name):
    step_dfs = []
    monkeypatch.setattr(
        corpus,
        "stage",
        lambda df, codec: step_dfs.append(df) or runtime.stage(df, codec),
    )
    step_dfs.append(OPERATORS[name][0](documents(spark, TEXTS)))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas",
        "".join(map(physical_plan, step_dfs)),
    )


def test_staging_preserves_session_config(spark):
    with spark_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert corpus.materialise(spark.range(3)).count() == 3
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "false"
        )
