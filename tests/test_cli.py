from datetime import datetime
from pathlib import Path

import pytest

from quayside import cli
from quayside.jobs import discover_jobs
from quayside.streaming.topics import KafkaTopic


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"quayside {name}" in capsys.readouterr().out
        assert name in parser.format_help()


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_options_are_parsed_by_type():
    args = [
        "--source-dir",
        "in",
        "--run-at",
        "2025-01-15T07:00+01:00",
        "--topic",
        "kafka://a.example:1/orders",
    ]
    options = cli.build_parser().parse_args(["send_failure_replay", *args])
    assert (options.run_at, options.topic) == (
        datetime(2025, 1, 15, 6),
        KafkaTopic("a.example:1", "orders"),
    )


def test_output_option_writes_result_as_parquet(spark, run, hostile, tmp_path):
    assert (
        run(
            "dim_stores",
            "--source-dir",
            hostile,
            "--run-at",
            "2030-01-01",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    output_rows = (
        spark.read.parquet(str(tmp_path / "out")).dropna(subset="open_date").collect()
    )
    assert {row.open_date.year + row.years_open for row in output_rows} == {2030}


def test_failed_quality_gate_returns_nonzero_exit_code(run, hostile, capsys):
    assert run("quality_gate", "--source-dir", hostile, "--no-strict") == 0
    assert run("quality_gate", "--source-dir", hostile) == 1
    assert "complaints, orders, returns, store_regions" in capsys.readouterr().err


def test_failed_source_returns_nonzero_exit_code(run, empty, capsys):
    assert run("land_sources", "--source-dir", empty) == 1
    assert "exchange_rates" in capsys.readouterr().err
