"""Command-line interface for the corpus reports."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rentlens.llm.queries import REPORTS
from rentlens.runtime import create_cli_session
from rentlens.sources.outputs import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report on a data directory and publish the result under the report's name."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="rentlens.llm", description="Report on a folder's documents."
    )
    parser.add_argument(
        "name", choices=reports, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args(argv)
    spark = create_cli_session()
    with publish(spark, arguments.output_dir) as output:
        output.save(arguments.name, reports[arguments.name](spark, arguments.data_dir))


if __name__ == "__main__":
    main()
