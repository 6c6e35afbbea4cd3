"""Tests for the corpus operator CLI."""

import pyarrow.parquet as pq

from quarterbook import cli
from quarterbook.llm.__main__ import build_parser
from quarterbook.llm.corpus import tokenizer_file
from quarterbook.llm.token_files import VOCABULARY_FILE
from tests.llm.support import write_documents


def test_each_command_writes_output(spark, tmp_path, capsys):
    def run_cli(*args: object) -> str:
        cli.run(spark, build_parser().parse_args(map(str, args)))
        return capsys.readouterr().out

    data_dir = write_documents(tmp_path, ["one", "two"])
    vocab_path = tokenizer_file(VOCABULARY_FILE)
    run_cli(
        "report",
        "quality_verdicts",
        "--data",
        data_dir,
        "--output",
        tmp_path / "verdicts",
    )
    assert pq.read_table(tmp_path / "verdicts")["n_words"].to_pylist() == [1, 1]
    assert ".tokens" in run_cli(
        "tokens",
        tmp_path / "ids",
        "--vocabulary",
        vocab_path,
        "--end-id",
        50256,
        "--data",
        data_dir,
    )
    # Synthetic ARC file with a single record.
    (tmp_path / "crawl.arc").write_bytes(
        b"ftp://a.example/ 10.0.0.1 19990101000000 text/plain 2\nhi\n"
    )
    assert ".warc.gz" in run_cli("warc", tmp_path, tmp_path / "converted")
