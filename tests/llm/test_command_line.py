import pytest

from quayside.llm import __main__ as command_line
from tests.comparison import assert_rows
from tests.llm.statements import run_statement


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in command_line.REPORTS)


def test_writes_report_to_output_path(spark, small_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda app_name: spark)
    command_line.main(
        [
            "exact_duplicates",
            "--source-dir",
            small_corpus.folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_statement("exact_duplicates", small_corpus.folder),
    )
