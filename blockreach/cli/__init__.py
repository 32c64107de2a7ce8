"""The command line: ``python -m blockreach COMMAND ...``.

A LAYER is PATH (stored by this library), PATH#NAME (GeoPackage) or PATH@EPSG (plain Parquet coordinates).
The target of a layer is PATH or PATH#NAME.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from blockreach.cli import fetching, layers, reading
from blockreach.cli.arguments import Arguments
from blockreach.jobs.ingest import IncompleteDownload
from blockreach.session import build_session, discarding_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one, and clear its intermediate results afterwards."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        with discarding_intermediates(spark):
            arguments.run(spark, arguments)
    except (ValueError, FileNotFoundError, IncompleteDownload) as refusal:
        parser.exit(1, f"{parser.prog}: {refusal}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blockreach", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Arguments], None], *positional: str
    ) -> argparse.ArgumentParser:
        word = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(word, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    for group in (fetching, layers, reading):
        group.add_commands(command)
    return parser
