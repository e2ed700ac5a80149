"""Shared utilities for corpus operators: input tables, document keys and staging."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.runtime import stage
from rentlens.sources.files import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

WORD = r"[^\x20\x09-\x0D]+"

# Non-null composite key that identifies and orders documents.
KEY = ["doc_order", "text_hash"]
NULL_ID_ORDER = 2**63 - 1

_BYTES_PER_CORE = 4 * 1024 * 1024

# These can only be set on the session. Neither affects job results or output.
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give each core an input split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size("documents.parquet") < n_cores * _BYTES_PER_CORE
    )
    return docs.repartition(n_cores) if is_small else docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute the ``KEY`` columns of a documents table."""
    doc_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_ORDER))
    return [
        doc_order.alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``KEY`` columns and ``text``, with null text replaced by an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` on ``KEY`` as a single struct column, which is null for unmatched rows.

    ``results`` must have at most one row per ``KEY``. Returns the joined DataFrame and the name of the struct column.
    """
    name = unique_column_name(docs, "findings")
    result_structs = results.select(F.struct("*").alias(name))
    join_condition = [
        key_expr == result_structs[name][key_name]
        for key_expr, key_name in zip(key_columns(), KEY)
    ]
    return docs.join(result_structs, join_condition, "left"), name


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    Wrapping the expression in a generator stops the optimiser from inlining it into each field or a later filter.
    """
    name = unique_column_name(rows, "record")
    with_struct = rows.withColumn(name, F.explode(F.array(struct_col)))
    fields = {
        field: with_struct[name][field]
        for field in with_struct.schema[name].dataType.names
    }
    return with_struct.withColumns(fields).drop(name)


def materialise(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in the shared directory and clean up the upstream shuffle files.

    Executors then hold shuffle data for one step at a time, so losing an executor only recomputes part of one step.
    The staged table persists until the application ends or :func:`rentlens.runtime.release_staged` releases it.
    """
    with _temporary_spark_conf(rows.sparkSession, _STAGE_SETTINGS):
        return stage(rows, "zstd")


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
