"""Tests for the command-line interface."""

from unittest import mock

import pytest
from pyspark.sql import SparkSession

from rentlens import catalog
from rentlens.cli import main
from rentlens.plans.collection import read_collected_listings
from rentlens.runtime import create_cli_session
from rentlens.sources.outputs import published
from tests import awkward
from tests.brute_force import Crawl
from tests.support import assert_rows, write_rows


def test_collect_respects_max_pages(spark, awkward_dir, tmp_path):
    main(["collect", awkward_dir, str(tmp_path), "--max-pages", "1"])
    assert_rows(
        read_collected_listings(published(spark, str(tmp_path))),
        Crawl(awkward_dir).snapshots(max_pages=1),
    )


def test_train_then_score(spark, awkward_dir, tmp_path):
    main(
        ["train", awkward_dir, str(tmp_path / "model"), "--rounds", "2", "--seed", "7"]
    )
    main(
        [
            "score",
            awkward_dir,
            str(tmp_path / "quotes"),
            "--model-dir",
            str(tmp_path / "model"),
        ]
    )
    settings = published(spark, str(tmp_path / "model")).read_json("training.json")
    assert (settings["rounds"], settings["seed"], settings["learning_rate"]) == (
        2,
        7,
        0.05,
    )
    assert (
        published(spark, str(tmp_path / "quotes"))
        .load("answers/outcome=accepted")
        .count()
        > 0
    )


def test_stream_command_processes_input_directory(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "scores.parquet",
        "holdout_scores",
        awkward.tables()["holdout_scores"],
    )
    main(["stream-errors", str(tmp_path / "inbox"), str(tmp_path / "out")])
    assert published(spark, str(tmp_path / "out" / "totals")).load("rows").count() > 0


def test_query_command_prints_or_publishes_result(spark, awkward_dir, tmp_path, capsys):
    main(["query", "top_cities", awkward_dir])
    assert "Ätzwil" in capsys.readouterr().out
    main(["query", "luxury_tail_report", awkward_dir, str(tmp_path)])
    assert published(spark, str(tmp_path)).load("luxury_tail_report").count() == 1


def test_help_lists_commands_and_all_queries_have_docstrings(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "pages-to-summary" in capsys.readouterr().out
    assert all(query.__doc__ for query in catalog.discover_queries().values())


def test_cli_session_enables_checkpoint_cleanup():
    with mock.patch.object(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    ):
        assert (
            create_cli_session()["spark.cleaner.referenceTracking.cleanCheckpoints"]
            == "true"
        )
