"""Tests for versioned output folders and the tables built on them."""

from pathlib import Path
from unittest import mock

import pytest

from rentlens.runtime import (
    interim_stages,
    release_staged,
    create_scratch_folder,
    shared_folder,
    stage,
)
from rentlens.sources import stored_tables
from rentlens.sources.files import Folder
from rentlens.sources.outputs import OutputFolder, publish, published
from rentlens.sources.stored_tables import (
    AppendTable,
    BucketedTable,
    GroupedTable,
    KeyedTable,
)
from rentlens.sources.tables import literal_table
from tests.support import assert_rows, physical_plan, spark_settings, stop_before_commit

SCHEMA = "name string, n int"


def test_only_committed_versions_are_read(spark, tmp_path):
    def publish_version(n_rows):
        with publish(spark, str(tmp_path)) as output:
            output.save("numbers", spark.range(n_rows))

    with pytest.raises(FileNotFoundError, match="no finished output"):
        published(spark, str(tmp_path))
    publish_version(1)
    with stop_before_commit():
        publish_version(2)
    assert published(spark, str(tmp_path)).load("numbers").count() == 1
    publish_version(3)
    assert published(spark, str(tmp_path)).load("numbers").count() == 3
    assert OutputFolder(spark, str(tmp_path)).committed() == ["v000001", "v000003"]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with publish(spark, str(tmp_path)) as output:
        output.report("audit", {"rows": 1})
    assert published(spark, str(tmp_path)).read_json("audit.json") == {"rows": 1}
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "CHANGES_BETWEEN_CHECKS", 2)
    append_table = AppendTable(spark, str(tmp_path / "appended"), SCHEMA)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["name"])
    grouped_table = GroupedTable(spark, str(tmp_path / "grouped"), SCHEMA, "name")
    batches = [
        [("a", 9), ("b", 9), ("c", 9)],
        [("a", 2)],
        [("d", 3)],
        [("b", 1)],
        [("e", 7)],
        [("e", 5)],
    ]
    reads_first_version = []
    for batch in batches:
        batch_df = literal_table(spark, batch, SCHEMA)
        append_table.append(batch_df)
        keyed_table.upsert(batch_df)
        grouped_table.replace(
            literal_table(spark, {*batch, ("c", 9)}, SCHEMA), batch_df.union(batch_df)
        )
        reads_first_version.append(
            any("v000001" in path for path in keyed_table.read().inputFiles())
        )

    assert_rows(append_table.read(), sum(batches, []))
    assert_rows(keyed_table.read(), [("a", 2), ("b", 1), ("c", 9), ("d", 3), ("e", 5)])
    assert_rows(grouped_table.read(), [("a", 2), ("b", 1), ("d", 3), ("e", 5)] * 2)
    assert reads_first_version == [True] * 4 + [False] * 2


def _count_shuffled_rows(df):
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def test_small_upsert_to_bucketed_table_does_not_shuffle_base_data(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/it's here", SCHEMA, ["name"])
    table.upsert(spark.range(2000).selectExpr("string(id) AS name", "0 AS n"))
    expected = dict.fromkeys(map(str, range(2000)), 0)
    for updates in ({"7": 1, "new": 1}, {"7": 2, "newer": 2}):
        table.upsert(literal_table(spark, updates.items(), SCHEMA))
        expected |= updates
        with spark_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": False,
            },
        ):
            df = table.read()
            assert _count_shuffled_rows(df) < 10 and "Bucketed: true" in physical_plan(
                df
            )
        assert_rows(table.read(), expected.items())
        table.compact()
    assert spark.catalog.listTables() == []


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", shared_folder(spark))
    )


def test_cleanup_deletes_only_staged_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    with interim_stages() as retain:
        intermediate_df = stage(source_df)
        result_df = retain(stage(intermediate_df.filter("id > 0")))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (source_df, intermediate_df, result_df)
    ]
    assert [path.exists() for path in files] == [
        True,
        False,
        True,
    ] and result_df.count() == 2
    release_staged(source_df, intermediate_df, result_df)
    Folder(spark, f"{tmp_path}/given").remove_temporary()
    assert [path.exists() for path in files] == [True, False, False]


def test_shared_folder_requires_reachable_warehouse_without_checkpoint_dir(
    spark, tmp_path
):
    def make_mock_session(master):
        context = mock.Mock(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
        return mock.Mock(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert shared_folder(make_mock_session("local[2]")).startswith(f"file:{tmp_path}/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_mock_session(master))
