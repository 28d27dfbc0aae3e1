"""Tests for parsing text fields into typed columns. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.support import TEXT_FIELDS, rows
from tillroll.operators.lines import normalize, with_parsed_date
from tillroll.operators.quality import quarantine

REFERENCE_PARSERS = {
    "quantity": plain.quantity,
    "invoice_date": plain.moment,
    "unit_price": plain.price,
    "customer_id": plain.customer_id,
}
NUMBERS = """6 6.0 6.9 -6.9 +7 007 .5 5. -.5 1E-3 1e1 12e+1 1.e2 170e-1 175e-1 -0 0e999 1e-999 1e999
2147483647 2147483647.9 2147483648 -2147483648.9 -2147483649 9223372036854775807 9223372036854775808
-9223372036854775808.0 9007199254740993.0 1.23455 -1.23455 0.00004 0.00005 5e-5 99999999999999.9999
99999999999999.99995 1e14 0.000000000000000000000000000000000000000000017e45
6.99999999999999999999999999999999999999999 17.00000000000000000000000000000000000000001
1.00004999999999999999999999999999999999999 0000000000000000000000000000000000000000000012
NaN Infinity 1,200 １２ ٣ - . e1 1e 1e1.5 0x10 1d 1f 1_0 --1 £2 #N/A""".split()
DATES = [
    "2020-03-04 05:06:00",
    "3/4/2020 5:06",
    "03/04/2020 05:06",
    "3/8/2020 2:30",
    "2020-03-08 02:30:00",
    "2/29/2024 23:59",
    "2/29/2023 0:00",
    "3/4/20 5:06",
    "31/12/2023 10:15",
    "1/1/2024 24:00",
    "1/1/2024 5:6",
    "2024-01-01 23:59:60",
    "2024-01-01T10:00:00",
    "2024-1-1 10:00:00",
    "2024-01-01",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
]
WHITESPACE_CASES = [
    None,
    "",
    " ",
    " 6 ",
    "\t6",
    "6\n",
    "6 6",
    "\xa06",
    " 3/4/2020 5:06 ",
    "3/4/2020  5:06",
]


def text_lines(spark, values):
    """Build a DataFrame with one row per value, repeating it in all four columns to be parsed."""
    records = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            **dict.fromkeys(REFERENCE_PARSERS, value),
        }
        for line_no, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, TEXT_FIELDS))


def assert_matches_reference_parsers(spark, values):
    typed_df = normalize(text_lines(spark, values).repartition(2)).orderBy("line_no")
    for value, row in zip(
        values, rows(typed_df.select(*REFERENCE_PARSERS)), strict=True
    ):
        assert row == tuple(parse(value) for parse in REFERENCE_PARSERS.values()), value


def test_edge_cases_match_reference_parsers(spark):
    assert_matches_reference_parsers(spark, NUMBERS + DATES + WHITESPACE_CASES)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,20}\.?[0-9]{0,25}([eE][+-]?[0-9]{1,2})?", fullmatch=True
        )
        | st.from_regex(
            r"[0-9]{1,2}/[0-9]{1,2}/20[0-9]{2} [0-2]?[0-9]:[0-6][0-9]", fullmatch=True
        ),
        min_size=40,
        max_size=60,
    )
)
def test_generated_values_match_reference_parsers(spark, values):
    assert_matches_reference_parsers(spark, values)


def test_extreme_exponents_do_not_hang_or_raise(spark):
    typed_df = normalize(
        text_lines(spark, ["1e99999999999999999999", "1e-99999999999999999999"])
    )
    assert rows(typed_df.select(*REFERENCE_PARSERS)) == [
        (None,) * 4,
        (0, None, 0, None),
    ]


def test_detects_date_formats(spark):
    parsed_df = with_parsed_date(
        text_lines(spark, [" ", DATES[0], "3/8/2020 2:30", "45123"])
    )
    assert rows(parsed_df.select("date_form", "invoice_date")) == [
        ("missing", None),
        ("iso", datetime(2020, 3, 4, 5, 6)),
        ("slash", datetime(2020, 3, 8, 2, 30)),
        ("unreadable", None),
    ]


def test_normalizes_typed_input_with_source_headers(spark):
    raw_df = spark.sql(
        """SELECT 536 AS INVOICENO, 85 AS StockCode, 'MUG' AS Description, -6.9D AS Quantity,
        TIMESTAMP '2020-03-04 05:06' AS InvoiceDate, 2.55D AS UnitPrice, 1.785E10 AS CustomerID,
        'France' AS Country, 'web' AS Channel"""
    )
    invoice_date = datetime(2020, 3, 4, 5, 6)
    assert rows(normalize(raw_df)) == [
        (
            "536",
            "85",
            "MUG",
            -6,
            invoice_date,
            Decimal("2.55"),
            17_850_000_000,
            "France",
            "web",
        )
    ]
    with pytest.raises(ValueError, match="UnitPrice, Country"):
        normalize(raw_df.drop("UnitPrice", "Country"))


def test_line_with_multiple_errors_is_quarantined_once(spark, tmp_path):
    errors_df = quarantine(text_lines(spark, [" 17.5 ", " ", None]), str(tmp_path))
    assert sorted(rows(errors_df)) == [
        ("a.csv", 0, "customer_id", " 17.5 "),
        ("a.csv", 0, "invoice_date", " 17.5 "),
    ]
    assert rows(spark.read.parquet(str(tmp_path)).select("line_no", "quantity")) == [
        (0, " 17.5 ")
    ]
