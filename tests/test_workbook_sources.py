"""Tests for reading ZIP archives and XLSX workbooks. The corrupt files are synthetic."""

import hashlib
import tracemalloc
from collections import Counter

import pytest

from tests import plain
from tests.support import row_multiset, rows, read_table_rows
from tests.workbooks import delivery, inline_string_rows, build_workbook
from tillroll.queries import files as queries
from tillroll.sources import workbooks
from tillroll.sources.tables import read_table
from tillroll.sources.xlsx import ActiveSheet

SHARED_STRINGS = [
    '<t xml:space="preserve"> a &amp; b </t>',
    "<r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh>",
    "<t/>",
]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="s"><v>2</v></c>', None),
        (
            '<c t="inlineStr"><is><t>a_x000D_\nb_x005F_x000D_</t></is></c>',
            "a\r\nb_x000D_",
        ),
        ("<c><v>2.5499999999999998</v></c>", "2.55"),
        ('<c s="3"><v>12.0</v></c>', "12"),
        ("<c><v>0</v></c>", "0"),
        ("<c><v>-4.0000000000000003E-5</v></c>", "-0.00004"),
        ("<c><v>1E+20</v></c>", "100000000000000000000"),
        ('<c s="1"><v>45292.478472222218</v></c>', "2024-01-01 11:29:00"),
        ('<c s="2"><v>45292.999999</v></c>', "2024-01-02 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1E+12</v></c>', "#VALUE!"),
        ('<c t="d"><v>2024-01-01T10:00:00Z</v></c>', "2024-01-01 10:00:00"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ("<c><f>A1*2</f><v>6</v></c>", "6"),
        ('<c t="str" s="1"><f>A1</f><v>007</v></c>', "007"),
        ("<c><f>A1*2</f></c>", None),
    ],
)
def test_converts_cell_values_to_text(cell, text):
    sheet = ActiveSheet(
        build_workbook(f"<row>{cell}<c><v>1</v></c></row>", shared=SHARED_STRINGS)
    )
    assert list(sheet.rows()) == [[text, "1"]]


def test_parses_dates_with_1904_epoch():
    sheet = ActiveSheet(
        build_workbook('<row><c s="1"><v>1.5</v></c></row>', from_1904=True)
    )
    assert list(sheet.rows()) == [["1904-01-02 12:00:00"]]


@pytest.mark.parametrize(("active", "text"), [(None, "first"), (1, "second")])
def test_reads_only_active_sheet(active, text):
    content = build_workbook(
        inline_string_rows([["first"]]), inline_string_rows([["second"]]), active=active
    )
    assert list(ActiveSheet(content).rows()) == [[text]]


def test_sparse_sheet_preserves_row_and_column_positions():
    xml = '<row r="3"><c r="AB3"><v>1</v></c><c r="AD3"/></row><row r="9"><c r="A9"/></row>'
    assert list(ActiveSheet(build_workbook(xml)).rows()) == [
        [],
        [],
        [None] * 27 + ["1"],
    ]


def test_xlsx_queries_match_reference_reader(spark, data_dir):
    sheets = {
        file["file_name"]: plain.sheet_records(file["content"])
        for file in read_table_rows(data_dir, "workbook_files")
    }
    assert row_multiset(queries.xlsx_scan(spark, data_dir)) == Counter(
        (name, row_no, tuple(cells))
        for name, records in sheets.items()
        for row_no, cells in enumerate(records, 1)
    )
    assert row_multiset(queries.xlsx_to_csv(spark, data_dir)) == Counter(
        (name, row_no, *fields)
        for name, records in sheets.items()
        for row_no, fields in enumerate(plain.source_fields(records), 2)
    )


def test_zip_scan_matches_reference_reader(spark, data_dir):
    expected = Counter()
    for file in read_table_rows(data_dir, "zip_archives"):
        status, member, content = plain.first_workbook(file["content"])
        size_and_hash = (
            (len(content), hashlib.sha256(content).hexdigest())
            if member
            else (None, None)
        )
        expected[file["file_name"], status, member, *size_and_hash] += 1
    assert row_multiset(queries.zip_scan(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query", [queries.zip_scan, queries.xlsx_scan, queries.xlsx_to_csv]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_peak_memory_does_not_grow_with_row_count():
    def measure_peak_memory(n_rows):
        content = build_workbook(
            inline_string_rows([f"cell {n}", "MUG"] for n in range(n_rows))
        )
        tracemalloc.start()
        try:
            assert (
                sum(len(page["rows"]) for page in workbooks.workbook_pages(content))
                == n_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(60_000) < 1.2 * measure_peak_memory(6_000)


def test_sheet_corrupted_after_valid_pages_returns_no_rows(spark):
    valid_xml = inline_string_rows([["text"]] * 9_000)
    # The second sheet is corrupted on purpose.
    files = [
        ("whole", build_workbook(valid_xml)),
        ("broken", build_workbook(valid_xml + "<row><c></row>")),
    ]
    pages = workbooks.read_pages(
        spark.createDataFrame(files, "file_name string, content binary")
    )
    assert row_multiset(workbooks.get_sheet_rows(pages).select("file_name")) == {
        ("whole",): 9_000
    }
    statuses = workbooks.get_file_statuses(pages).selectExpr(
        "file_name", "problem IS NOT NULL"
    )
    assert sorted(rows(statuses)) == [("broken", True), ("whole", False)]
