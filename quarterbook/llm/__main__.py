"""The command line of the corpus operators: `python -m quarterbook.llm COMMAND`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook import cli
from quarterbook.cli.options import OUTPUT_OPTION, Arguments, command, kept, option
from quarterbook.llm.corpus import read_corpus
from quarterbook.llm.decontamination import benchmark_leaks
from quarterbook.llm.languages import language_predictions
from quarterbook.llm.line_quality import quality_verdicts
from quarterbook.llm.near_duplicates import near_duplicate_groups
from quarterbook.llm.personal_data import personal_data_spans
from quarterbook.llm.pieces import piece_round_trip
from quarterbook.llm.token_files import write_token_files
from quarterbook.llm.toxicity import toxicity_scores
from quarterbook.llm.url_filters import url_verdicts
from quarterbook.llm.web_archives import Conversion, convert_archives
from quarterbook.session import build_session

# Jobs that read a corpus directory and return a single DataFrame.
REPORTS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        near_duplicate_groups,
        benchmark_leaks,
        personal_data_spans,
        language_predictions,
        toxicity_scores,
        url_verdicts,
        piece_round_trip,
    )
}

CORPUS_OPTION = option(
    "--data",
    required=True,
    help="the folder of documents.parquet and the other corpus tables",
)


@command(option("name", choices=REPORTS), CORPUS_OPTION, OUTPUT_OPTION)
def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one operator over a whole corpus."""
    return kept(REPORTS[args.name](spark, args.data), args)


@command(
    option("folder", help="a new folder for the shards"),
    option("--vocabulary", required=True, help="a file of the tokenizers library"),
    option(
        "--end-id", type=int, required=True, help="the id that closes each document"
    ),
    CORPUS_OPTION,
)
def tokens(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the documents as binary token files."""
    documents = read_corpus(spark, args.data)
    return write_token_files(documents, args.folder, args.vocabulary, args.end_id)


@command(
    option("source", help="a folder of ARC files"),
    option("target", help="a new folder for the WARC files"),
    option(
        "--least-revisit-bytes",
        type=int,
        default=0,
        help="smaller payloads are stored every time",
    ),
)
def warc(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a legacy ARC crawl to WARC."""
    return convert_archives(
        spark, args.source, args.target, Conversion(args.least_revisit_bytes)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the corpus commands."""
    return cli.build_command_parser(
        [report, tokens, warc],
        "python -m quarterbook.llm",
        "Prepare a text corpus for training.",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    cli.run(build_session(args.master), args)


if __name__ == "__main__":
    main()
