"""Contract tests for all operators: nulls, duplicate rows, duplicate IDs, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.operators import OPERATORS, TEXT
from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text

ROWS = [
    *[(1, TEXT, "a")] * 3,
    (2, TEXT, None),
    (2, random_text(1, 60), "a"),
    (None, f"{TEXT} now", "b"),
    (None, None, None),
    (3, "", "b"),
    (4, "\0 \n", "b"),
    (5, "x" * 200_000, "b"),
    (6, random_text(2, 60_000), "b"),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, output_column, preserves_columns = OPERATORS[name]
    docs = documents(spark, ROWS).withColumns(
        {column: F.lit("mine") for column in (*CONFLICTING_COLUMNS, output_column)}
    )
    result = operator(
        docs.withColumns(
            {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")}
        )
    )
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    assert len({repr(row) for row in rows if row["doc_id"] == 1}) == 1
    assert all(row[output_column] not in (None, "mine") for row in rows)
    assert not preserves_columns or all(
        row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_column, _ = OPERATORS[name]
    result = operator(documents(spark, []))
    assert output_column in result.columns
    assert result.collect() == []
