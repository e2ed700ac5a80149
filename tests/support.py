"""Helpers for building test tables and comparing results."""

import io
import itertools
import math
import os
import time
import zipfile
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.sources.files import Folder
from rentlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows, **options):
    """Write tuples as one Parquet file with the schema of an input table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(","))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, **options)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def backdate(path, days):
    timestamp = time.time() - days * 24 * 3600
    os.utime(path, (timestamp, timestamp))


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching files so that reading them inside the block fails."""
    original_contents = {path: path.read_bytes() for path in Path(folder).glob(pattern)}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def read_rows(data_dir, table):
    """Read a table's rows with PyArrow, bypassing Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the cursor."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(f"{data_dir}/{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_rows(frame, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and floating-point rounding."""
    actual = sorted(map(tuple, frame.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def stop_before_commit(folder="", skip=0):
    """Inject a failure just before a commit and assert that the block raises it.

    Only commits to paths ending in ``folder`` are affected, and the first ``skip`` of those succeed.
    """
    original_write_json = Folder.write_json
    commit_counter = itertools.count()

    def write_or_fail(self, name, content):
        if (
            self.path.endswith(folder)
            and name.startswith("_committed/")
            and next(commit_counter) >= skip
        ):
            raise RuntimeError("stopped by the test")
        original_write_json(self, name, content)

    with mock.patch.object(Folder, "write_json", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def spark_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def with_read_counter(frame, read_counter):
    """Wrap the DataFrame so that every row read increments the ``read_counter`` accumulator."""

    def count_row():
        read_counter.add(1)
        return True

    return frame.filter(
        F.udf(count_row, "boolean", useArrow=False).asNondeterministic()()
    )


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def card(text, href):
    """Return the HTML for one listing card."""
    href_attribute = "" if href is None else f' href="{escape(href)}"'
    return (
        f'<div class="filter-item" id="filter-item-1"><a id="link-result-item-1"{href_attribute}>'
        f'<div><strong class="title">{escape(text)}</strong></div></a></div>'
    )


def build_workbook(rows, shared_strings=False):
    """Return xlsx bytes with ``rows`` in the first worksheet, stored as sheet2.xml. ``None`` rows are omitted."""
    string_table = []

    def render_cell(address, value):
        if value is None:
            return f'<c r="{address}"/>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        string_table.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_relationships(**targets):
        items = (
            f'<Relationship Id="{rel_type}-1" Type="urn:x/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets.items()
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    cells = {
        n: "".join(render_cell(f"{c}{n}", v) for c, v in zip("ABCDEF", row))
        for n, row in enumerate(rows, 1)
        if row
    }
    sheet = "".join(f'<row r="{n}">{content}</row>' for n, content in cells.items())
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet="/xl/worksheets/sheet2.xml", sharedStrings="sharedStrings.xml"
        ),
        "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="worksheet-1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="urn:s"><sheetData>{sheet}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f"<sst>{''.join(string_table)}</sst>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return content.getvalue()
