"""Check that every query with reference SQL returns the same result as that SQL run in DuckDB."""

import importlib
import pkgutil

import pytest

from rentlens import plans, streaming
from tests.support import assert_rows, run_sql


def _discover_queries_with_sql():
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                query_module = importlib.import_module(
                    module_info.name.removesuffix("_sql")
                )
                for name, sql in vars(
                    importlib.import_module(module_info.name)
                ).items():
                    query = getattr(query_module, name.lower(), None)
                    if (
                        name.isupper()
                        and getattr(query, "__module__", None) == query_module.__name__
                    ):
                        yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_rows(result, expected.fetchall())
