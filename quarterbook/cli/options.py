"""Shared CLI options and helpers for declaring commands."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterbook.periods import Period
from quarterbook.storage.warehouse import Warehouse

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Arguments], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand named after its handler function. Any DataFrame the handler returns is displayed."""

    run: CommandHandler
    options: Sequence[Option]


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Declare a command with its options."""
    return lambda handler: Command(handler, options)


def option(*names: str, **kwargs: object) -> Option:
    """Declare a CLI argument using the same parameters as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(*names, **kwargs)


DATA_OPTION = option(
    "--data",
    required=True,
    help="the folder of the input tables, or of a warehouse that holds them",
)
WAREHOUSE_OPTION = option(
    "--warehouse", required=True, help="the folder of the warehouse"
)
PERIOD_OPTION = option(
    "--period", type=Period.parse, help="one quarter, such as 2023Q4; by default all"
)
OUTPUT_OPTION = option(
    "--output", help="a new folder to write the whole result to, as Parquet"
)


def open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Open the warehouse specified by `--warehouse` and `--schema`."""
    return Warehouse(spark, args.warehouse, args.schema)


def kept(result_df: DataFrame, args: Arguments) -> DataFrame:
    """Write the result as Parquet and read it back if `--output` is set; otherwise return it unchanged."""
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return result_df.sparkSession.read.schema(result_df.schema).parquet(args.output)
