"""Tests for the standard reports, using handwritten invoice lines and hand-computed results."""

from decimal import Decimal as D

import pytest
from pyspark.sql.functions import lit

from tests.support import make_lines_df, write_landing_files, line, rows
from tillroll.functions.money import percentage, rounded_mean
from tillroll.operators import lines as line_ops
from tillroll.operators import reports
from tillroll.sources.csv import read_uniform_csv

# Synthetic data: each invoice covers one case, e.g. a duplicate, a tie or a sale that is a return.
EDGE_CASES = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
100,S1,MUG,2,2020-12-01 08:00:00,5,1,United Kingdom
100,S1,MUG,2,2020-12-01 08:00:00,5,1,United Kingdom
101,S1,mug,4,2020-12-31 23:59:00,5,2,France
102,S2,"TRAY 7"" WIDE, RED",3,2021-01-01 00:00:00,10,,Germany
103,,,1,2021-01-15 12:00:00,7,3,Spain
104,S3,PAD,5,2021-12-01 09:00:00,0.001,4,Italy
105,S4,LAMP,1,2021-12-02 09:00:00,7,5,Norway
106,S4,LAMP,1,,2,6,
C107,S1,MUG,-2,2021-02-01 10:00:00,5,1,United Kingdom
C107,S4,LAMP,-1,2021-02-01 10:00:00,7,1,United Kingdom
C108,S5,FEE,1,2021-02-02 10:00:00,3,7,Portugal
c109,S1,MUG,-1,2021-02-03 10:00:00,5,8,France
110,S6,SAMPLE,9,2021-03-01 10:00:00,0,9,France
A111,S7,ADJUST,1,2021-03-02 10:00:00,-50,,United Kingdom
112,S1,MUG,,2021-03-03 10:00:00,5,10,France
,S4,LAMP,1,2021-03-04 10:00:00,1,6,United Kingdom
"""


@pytest.fixture(scope="module", params=["inferred", "text"])
def lines(spark, tmp_path_factory, request):
    folder = write_landing_files(
        tmp_path_factory.mktemp("edge_cases"), {"lines.csv": EDGE_CASES}
    )
    return line_ops.normalize(
        read_uniform_csv(spark, folder, infer=request.param == "inferred")
    )


@pytest.fixture(scope="module")
def sales(lines):
    return line_ops.filter_sales(lines)


def test_sales_and_returns_are_neither_disjoint_nor_exhaustive(lines):
    assert rows(reports.row_counts(lines)) == [(16, 10, 3)]


def test_null_invoice_numbers_count_as_one_invoice(lines):
    assert rows(reports.invoice_count(lines)) == [(14,)]
    assert rows(reports.return_rate(lines)) == [(14, 2, D("14.29"))]
    assert rows(reports.return_rate(lines, prefix="A")) == [(14, 1, D("7.14"))]


def test_product_volume_counts_description_variants_separately(sales):
    assert rows(reports.product_volume(sales)) == [
        ("S3", "PAD", 5),
        ("S1", "MUG", 4),
        ("S1", "mug", 4),
        ("S2", 'TRAY 7" WIDE, RED', 3),
        ("S4", "LAMP", 3),
        (None, None, 1),
        ("S5", "FEE", 1),
    ]


def test_top_countries_break_ties_by_name(sales):
    expected = [
        ("Germany", 30),
        ("France", 20),
        ("Norway", 7),
        ("Spain", 7),
        ("Portugal", 3),
    ]
    assert rows(reports.top_countries(sales)) == expected
    assert rows(reports.top_countries(sales, home="Germany", k=1)) == [
        ("United Kingdom", 21)
    ]


def test_undated_sales_are_grouped_under_null_month(sales):
    assert rows(reports.monthly_revenue(sales)) == [
        (2020, 12, 40),
        (2021, 1, 37),
        (2021, 12, D("7.01")),
        (2021, 2, 3),
        (None, None, 2),
        (2021, 3, 1),
    ]


def test_tied_customers_share_a_rank(sales):
    assert rows(reports.rank_customers(reports.customer_profile(sales))) == [
        (1, 20, 2, 10, 1, 1),
        (2, 20, 1, 20, 1, 2),
        (3, 7, 1, 7, 3, 3),
        (5, 7, 1, 7, 3, 4),
        (6, 3, 1, D("1.5"), 5, 5),
        (7, 3, 1, 3, 5, 6),
        (4, D("0.01"), 1, D("0.01"), 7, 7),
    ]


def test_enriched_sales_are_sorted_by_customer(sales, as_on_a_cluster):
    assert [row[0] for row in rows(reports.enrich_sales(sales))] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
    ]


def test_kpi_summary(lines):
    assert rows(reports.kpi_summary(lines)) == [
        (14, 7, D("90.01"), "PAD", 5, 1, 20, 10, 0, 2, 1, "2020-12", 40, D("14.29"))
    ]


def test_invoice_totals_are_rounded_before_averaging(spark):
    prices = enumerate(["0.005", "0.005", "0.004"])
    sales_df = line_ops.filter_sales(
        make_lines_df(spark, [line(str(n), price=price) for n, price in prices])
    )
    assert rows(reports.ticket_stats(reports.invoice_totals(sales_df))) == [
        (D("0.01"), 0, D("0.01"))
    ]


def test_customer_spend_is_rounded_before_ranking(spark):
    sales_df = line_ops.filter_sales(
        make_lines_df(spark, [line(price="1.001"), line(price="1.004", customer_id=2)])
    )
    ranking_df = reports.rank_customers(reports.customer_profile(sales_df))
    assert rows(ranking_df.select("rank")) == [(1,), (1,)]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, D("0.01")),
        ("4999999999.9999", 10**12, D("0.00")),
        ("200000000000000000000000.01", 2, D("100000000000000000000000.01")),
        ("0", 0, None),
    ],
)
def test_means_are_rounded_only_once(spark, total, count, mean):
    mean_col = rounded_mean(
        lit(D(total)).cast("decimal(38,4)"), lit(count).cast("bigint")
    )
    assert spark.range(1).select(mean_col).first()[0] == mean


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 32, D("3.12")), (3, 32, D("9.38")), (0, 0, None)],
)
def test_percentages_round_half_to_even(spark, part, whole, expected):
    assert (
        spark.range(1).select(percentage(lit(part), lit(whole))).first()[0] == expected
    )
