"""Command-line interface for loading and querying a persistent warehouse."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quarterbook.cli import loading, reading
from quarterbook.cli.options import Arguments, Command
from quarterbook.explore.lookups import DISPLAY_ROWS
from quarterbook.explore.sql import QueryError
from quarterbook.operators.sizing import temporary_steps
from quarterbook.plans.json_loads import DeliveryTooLarge
from quarterbook.session import build_session
from quarterbook.storage.warehouse import LoadMismatch, NameTaken


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all commands and their options."""
    parser = build_command_parser(
        [*loading.COMMANDS, *reading.COMMANDS], "quarterbook", __doc__
    )
    parser.add_argument(
        "--schema",
        help="the warehouse's name in the catalog; by default one made from its folder",
    )
    return parser


def build_command_parser(
    commands: Sequence[Command], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser for the given commands. Its parsed arguments can be passed to `run`."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="where Spark runs; by default what spark-submit was told"
    )
    parser.add_argument(
        "--rows", type=int, default=DISPLAY_ROWS, help="the most rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        subparser = subparsers.add_parser(
            command.run.__name__,
            help=command.run.__doc__,
            description=command.run.__doc__,
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, show its result if it has one, and clean up its intermediate results."""
    with temporary_steps(spark):
        result_df = args.run(spark, args)
        if result_df is not None:
            result_df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = build_parser().parse_args(argv)
    try:
        run(build_session(args.master), args)
    except QueryError as error:
        sys.exit(f"The query failed: {error}")
    except (DeliveryTooLarge, LoadMismatch, NameTaken) as error:
        sys.exit(str(error))
