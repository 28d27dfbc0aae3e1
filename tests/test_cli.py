"""Test each CLI command on small synthetic deliveries."""

import pytest

from tests import plain
from tests.support import write_landing_files, rows
from tests.workbooks import delivery
from tillroll.cli import available_queries, main
from tillroll.plans import export
from tillroll.streaming.reports import read_report

CSV_CONTENT = f"""{",".join(plain.HEADERS)}
1,S1,MUG,2,1/10/2024 9:00,1.5,7,Spain
2,S1,MUG,1,2/10/2024 9:00,4,8,United Kingdom
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_prepare_then_export_matches_run_command(spark, run, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in", {"a.zip": delivery("1"), "b.zip": delivery("C2")}
    )
    run("prepare", landing_dir, tmp_path / "csv")
    run("export", tmp_path / "csv", tmp_path / "in steps")
    run("run", landing_dir, tmp_path / "at once")
    for dir_name in ("in steps", "at once"):
        report_df = export.read_report(spark, str(tmp_path / dir_name), "return_rate")
        assert rows(report_df) == [(2, 1, 50)]


def test_export_with_custom_home_market(spark, run, tmp_path):
    landing_dir = write_landing_files(tmp_path / "in", {"a.csv": CSV_CONTENT})
    output_dir = tmp_path / "out"
    run("export", landing_dir, output_dir, "--home", "Spain", "--single-files")
    assert rows(export.read_report(spark, str(output_dir), "top_countries")) == [
        ("United Kingdom", 4)
    ]
    assert len(list(output_dir.glob("[!_]*/*.csv"))) == len(export.REPORT_SCHEMAS)


def test_queries_are_listed_shown_and_written(run, small_dir, tmp_path):
    assert [row.split()[0] for row in run("list").splitlines()] == list(
        available_queries()
    )
    assert "total_revenue" in run("query", "top_countries", small_dir)
    run("query", "xlsx_scan", small_dir, "--output", tmp_path)
    assert any('[""InvoiceNo"",' in path.read_text() for path in tmp_path.glob("*.csv"))


def test_infer_prints_schema_and_writes_parquet(spark, run, tmp_path):
    stdout = run(
        "infer",
        write_landing_files(tmp_path / "in", {"a.csv": CSV_CONTENT}),
        tmp_path / "typed",
    )
    assert "UnitPrice: double" in stdout
    assert spark.read.parquet(str(tmp_path / "typed")).count() == 2
