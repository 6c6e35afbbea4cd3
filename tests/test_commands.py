"""End-to-end CLI tests, from downloaded files to query results. Each command uses a new schema, like a new session."""

from collections.abc import Callable

import pytest

from quarterbook import cli
from quarterbook.session import unique_name
from tests.odd_tables import make_zip

# Synthetic test data: the four files of a quarter with one filing.
FILES = {
    "num.txt": (
        "adsh\ttag\tversion\tddate\tqtrs\tuom\tsegments\tcoreg\tvalue\n"
        "a\tCash\tv\t20231231\t0\tUSD\t\t\t{value}\n"
    ),
    "pre.txt": (
        "adsh\treport\tline\tstmt\tinpth\trfile\ttag\tversion\tplabel\n"
        "a\t1\t1\tBS\t0\tH\tCash\tv\tCash in hand\n"
    ),
    "sub.txt": "adsh\tcik\tname\tsic\tfiled\na\t7\tHarbor One\t12\t2024010{value}\n",
    "tag.txt": "tag\tversion\nCash\tv\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys) -> Callable[..., str]:
    """Run a CLI command and return its stdout without spaces. Arguments starting with @ are paths under tmp_path."""

    def run_command(command: str, *extra_args: str) -> str:
        args = [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
        cli.run(
            spark,
            cli.build_parser().parse_args(
                ["--schema", unique_name("command"), *args, *extra_args]
            ),
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def download(tmp_path) -> Callable[[str, int], None]:
    """Write a ZIP archive with the given value as its only fact to the downloads directory."""

    def write_archive(name: str, value: int) -> None:
        (tmp_path / "downloads").mkdir(exist_ok=True)
        members = {
            member: template.format(value=value).encode()
            for member, template in FILES.items()
        }
        (tmp_path / "downloads" / name).write_bytes(make_zip(members))

    return write_archive


def test_each_new_quarter_is_landed_loaded_built_and_merged(run, download):
    for quarter, value in (("2023q4", 5), ("2024q1", 6)):
        download(f"{quarter}.zip", value)
        run("land zip_archives @downloads --data @data")
        run(f"load typed --data @data --warehouse @store --period {quarter}")
        assert "|not_null|1|0|true|" in run(
            f"models --data @store --warehouse @store --period {quarter}"
        )
        run(f"merge latest-values --data @store --warehouse @store --period {quarter}")

    assert run("report scan_zip_members --data @data").count("num.txt") == 2
    assert "|11|" in run(
        "sql --warehouse @store",
        "SELECT int(sum(value)) FROM stg_num JOIN sub USING (source_file)",
    )
    latest_query = "SELECT int(value) FROM latest_values WHERE cik = :cik"
    assert "|6|" in run("sql --warehouse @store --parameter cik=7", latest_query)
    assert "|financial_metrics|" in run("tables --warehouse @store")
    assert "|5.0000000000|" not in run(
        "preview financial_metrics --warehouse @store --period 2024Q1"
    )
    assert (
        run("facts --company HARBOR --data @store --warehouse @store").count(
            "|HarborOne|Cash|"
        )
        == 2
    )
    assert "HarborOne" not in run("facts --company % --data @store --warehouse @store")
    assert "|sic|between|1|false|" in run(
        "check --data @store --warehouse @store --period 2024Q1"
    )


def test_watch_loads_each_distinct_archive_once(run, download, tmp_path):
    download("2023q4.zip", 5)
    run("watch @downloads --warehouse @store")
    (tmp_path / "downloads/2023_Q4.zip").write_bytes(
        (tmp_path / "downloads/2023q4.zip").read_bytes()
    )
    download("2024q1.zip", 6)
    run("watch @downloads --warehouse @store")
    assert "|2|11|" in run(
        "sql --warehouse @store", "SELECT count(*), sum(int(value)) FROM raw_num_text"
    )


def test_landed_text_files_are_streamed_and_loaded_as_json(run, tmp_path):
    (tmp_path / "files/2023/q4").mkdir(parents=True)
    for names in (["num.txt", "pre.txt"], ["sub.txt", "tag.txt"]):
        for name in names:
            (tmp_path / "files/2023/q4" / name).write_text(FILES[name].format(value=5))
        run("land tsv_lines @files --data @data")
        run("stream deliveries --data @data --warehouse @store")
    assert "|[]|8|" in run(
        "sql --warehouse @store", "SELECT missing, line_count FROM delivery_status"
    )

    run("load json-chunks --data @data --warehouse @store")
    assert (
        run("sql --warehouse @store", "SELECT section_type FROM json_sections").count(
            "|BalanceSheet|"
        )
        == 1
    )
    assert "Cashinhand" in run("preview json_records --warehouse @store")
    run("chunks @exported --data @data")
    assert len(list(tmp_path.glob("exported/source_file=2023Q4/part-*.gz"))) == len(
        FILES
    )

    run("land json_chunks @exported --data @data")
    for _ in range(2):
        run("load landed-json --data @data --warehouse @second --period 2023Q4")
    assert (
        run(
            "sql --read-only --warehouse @second",
            "SELECT section_type FROM json_sections",
        ).count("|Bal")
        == 1
    )


def test_late_arriving_archive_refreshes_facts(run, download):
    for name, value in (("2023q4.zip", 5), ("late-2023q4.zip", 6)):
        download(name, value)
        run("land zip_archives @downloads --data @data")
        run("refresh --data @data --warehouse @store")
    assert "|4|22|" in run(
        "sql --warehouse @store",
        "SELECT count(*), int(max(total_value)) FROM financial_metrics",
    )


def test_resume_loads_only_new_quarters(run, odd_dir):
    first_output = run("resume raw_sub --warehouse @store --data", odd_dir)
    assert "|2023Q4|1|" in first_output
    assert sorted(
        run("resume raw_sub --warehouse @store --data", odd_dir).split()
    ) == sorted(first_output.split())


def test_reports_are_listed_with_descriptions(run):
    assert "|balance_check|Testthebalancesheetequation" in run("reports")
