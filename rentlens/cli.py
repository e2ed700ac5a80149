"""Command-line interface with one subcommand per job, plus ``query`` for running named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from rentlens import catalog
from rentlens.models.rent_model import BoostingConfig
from rentlens.operators.arrivals import DEFAULT_NUM_BATCHES
from rentlens.operators.crawl import MAX_PAGES
from rentlens.plans import (
    archiving,
    cards,
    collection,
    deliveries,
    gdp,
    importing,
    model_data,
    preparation,
    scoring,
    study,
    training,
)
from rentlens.runtime import create_cli_session
from rentlens.sources.outputs import publish
from rentlens.sources.tables import GDP_YEAR
from rentlens.streaming import live_market, monitors, quotes, snapshots
from rentlens.streaming.inbox import FILES_PER_BATCH, follow


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of 1 or more")
    return int(text)


_OPTIONS = {
    "--max-pages": {
        "type": _parse_count,
        "default": MAX_PAGES,
        "help": "result pages to use per canton",
    },
    "--run-ids": {"type": int, "nargs": "+", "help": "rebuild only these crawl runs"},
    "--year": {"type": int, "default": GDP_YEAR, "help": "the year of the GDP figures"},
    "--only-year": {"type": int, "help": "publish only this year's file"},
    "--batches": {
        "type": _parse_count,
        "default": DEFAULT_NUM_BATCHES,
        "help": "arrival periods to apply one after the other",
    },
    "--model-dir": {
        "required": True,
        "help": "the folder that the train command published to",
    },
    "--data-dir": {
        "required": True,
        "help": "the folder with the tables that are not streamed",
    },
    "--cantons-csv": {"help": "a cantons table to use in place of Switzerland's"},
    "--files-per-batch": {
        "type": _parse_count,
        "default": FILES_PER_BATCH,
        "help": "the most files to take in one batch",
    },
}

# Command name -> (job, *options).
_JOBS = {
    "collect": (collection.run_collection, "--max-pages"),
    "collect-first-page": (collection.run_first_page_collection,),
    "rebuild": (cards.run_rebuild, "--run-ids"),
    "clean-gdp": (gdp.run_gdp_cleaning, "--year"),
    "publish-gdp": (gdp.run_gdp_publishing, "--only-year"),
    "load": (deliveries.run_load,),
    "append": (deliveries.run_append,),
    "export": (deliveries.run_export,),
    "publish-latest": (deliveries.run_latest, "--batches"),
    "upsert": (deliveries.run_upsert, "--batches"),
    "prepare": (preparation.run_preparation, "--year"),
    "study": (study.run_study, "--year"),
    "pages-to-summary": (study.run_pages_to_summary,),
    "cities": (model_data.run_city_lookup,),
    "split": (model_data.run_split,),
    "rent-statistics": (model_data.run_rent_statistics,),
    "validate": (scoring.run_validation,),
    "score": (scoring.run_scoring, "--model-dir"),
    "appraise": (scoring.run_appraisal, "--model-dir"),
}

# Command name -> (streaming job, source table, *options).
_STREAMING_JOBS = {
    "stream-snapshots": (
        snapshots.keep_snapshots,
        "search_pages",
        "--data-dir",
        "--max-pages",
    ),
    "stream-urls": (monitors.keep_new_urls, "listings"),
    "stream-rents": (monitors.keep_daily_rents, "listings"),
    "stream-errors": (monitors.keep_daily_errors, "holdout_scores"),
    "stream-quotes": (
        quotes.keep_answering,
        "rent_requests",
        "--data-dir",
        "--model-dir",
    ),
}


def _train(spark: SparkSession, data_dir: str, model_dir: str, **settings) -> None:
    training.run_training(spark, data_dir, model_dir, BoostingConfig(**settings)).load(
        "metrics"
    ).show()


def _evaluate(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str, **settings
) -> None:
    training.run_evaluation(
        spark, data_dir, output_dir, model_dir, BoostingConfig(**settings)
    ).load("metrics").show()


def _run_streaming_job(
    job: Callable,
    table: str,
    spark: SparkSession,
    inbox: str,
    files_per_batch: int,
    **arguments,
) -> None:
    with follow(
        spark, inbox, table, arguments["output_dir"], files_per_batch
    ) as stream:
        job(stream, **arguments)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    """Run a named query, and publish its result or show its first rows."""
    result = catalog.discover_queries()[name](spark, data_dir)
    if output_dir is None:
        result.show(40, truncate=60)
        return
    with publish(spark, output_dir) as output:
        output.save(name, result)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentlens", description="Rental-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        subparser.set_defaults(run=handler)
        return subparser

    for name, (job, *options) in _JOBS.items():
        add_command(name, job, job, "data_dir", "output_dir", *options)

    import_args = ("listings_csv", "gdp_csv", "output_dir", "--cantons-csv")
    add_command("import", importing.run_import, importing.run_import, *import_args)
    add_command(
        "import-gdp", gdp.run_gdp_import, gdp.run_gdp_import, "gdp_dir", "data_dir"
    )
    add_command(
        "archive",
        archiving.run_archiving,
        archiving.run_archiving,
        "data_dir",
        "delivery_dir",
        "archive_dir",
    )
    add_command(
        "deliver",
        archiving.run_delivery,
        archiving.run_delivery,
        "delivery_dir",
        "archive_dir",
    )
    add_command(
        "compact", archiving.run_compaction, archiving.run_compaction, "archive_dir"
    )
    add_command(
        "explain",
        training.run_explanation,
        training.run_explanation,
        "model_dir",
        "output_dir",
    )

    train_parser = add_command(
        "train", training.run_training, _train, "data_dir", "model_dir"
    )
    evaluate_parser = add_command(
        "evaluate",
        training.run_evaluation,
        _evaluate,
        "data_dir",
        "model_dir",
        "output_dir",
    )
    for subparser in (train_parser, evaluate_parser):
        for setting, default in asdict(BoostingConfig()).items():
            subparser.add_argument(
                f"--{setting.replace('_', '-')}", type=type(default), default=default
            )

    for name, (job, table, *options) in _STREAMING_JOBS.items():
        add_command(
            name,
            job,
            partial(_run_streaming_job, job, table),
            "inbox",
            "output_dir",
            "--files-per-batch",
            *options,
        )
    summary_args = (
        "archive_dir",
        "data_dir",
        "output_dir",
        "--year",
        "--files-per-batch",
    )
    add_command(
        "stream-summary",
        live_market.run_summary_stream,
        live_market.run_summary_stream,
        *summary_args,
    )

    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name",
        choices=catalog.discover_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_dir", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from ``spark-submit`` or Spark's defaults."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    arguments.pop("run")(create_cli_session(), **arguments)
