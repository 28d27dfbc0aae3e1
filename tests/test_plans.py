"""Tests for the physical plan properties that reports rely on to scale."""

import re

import pytest

from tests.support import write_landing_files, get_physical_plan
from tillroll.cli import available_queries
from tillroll.operators.lines import normalize, with_period, with_revenue
from tillroll.schema import SOURCE_HEADERS
from tillroll.session import settings
from tillroll.sources.csv import read_csv
from tillroll.storage.scratch import spool

SALE_COLUMNS = {"quantity", "unit_price"}
# The JVM interprets methods with more bytecode than this instead of compiling them.
JIT_LIMIT = 8_000


@pytest.fixture
def plan(spark, small_dir, monkeypatch):
    """Yield a function returning the plans of a named query and its materialized summaries."""
    summary_plans = []

    def spool_spy(df):
        summary_plans.append(get_physical_plan(df))
        return spool(df)

    def get_query_plans(name):
        summary_plans.clear()
        return get_physical_plan(available_queries()[name](spark, small_dir)) + "".join(
            summary_plans
        )

    monkeypatch.setattr("tillroll.operators.skew.spool", spool_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_query_plans


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("row_counts", {"invoice_no", *SALE_COLUMNS}, 0),
        ("total_revenue", SALE_COLUMNS, 0),
        ("invoice_count", {"invoice_no"}, 1),
        ("return_rate", {"invoice_no"}, 1),
        ("customer_count", {"customer_id", *SALE_COLUMNS}, 1),
        ("customer_profile", {"customer_id", "invoice_no", *SALE_COLUMNS}, 1),
        ("product_volume", {"stock_code", "description", *SALE_COLUMNS}, 1),
        ("top_countries", {"country", *SALE_COLUMNS}, 1),
        ("ticket_stats", {"invoice_no", *SALE_COLUMNS}, 1),
        ("basket_stats", {"invoice_no", "stock_code", *SALE_COLUMNS}, 1),
        ("monthly_revenue", {"invoice_date", *SALE_COLUMNS}, 1),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan, name, columns, shuffles):
    plan_text = plan(name)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan_text.count("Exchange hashpartitioning") == shuffles
    assert "Python" not in plan_text and "SortAggregate" not in plan_text


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("sales_lines", "GreaterThan(unit_price,0"),
        ("return_lines", "StringStartsWith(invoice_no,C)"),
        ("known_customer_sales", "IsNotNull(customer_id)"),
        ("foreign_sales", "Not(EqualTo(country,United Kingdom))"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert condition in plan(name).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name", ["top_countries", "top_products", "top_customers", "top_ranked_customers"]
)
def test_top_k_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


def test_top_k_per_country_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_products_per_country"))


@pytest.mark.parametrize("name", ["customer_ranking", "product_abc", "return_matching"])
def test_large_ordered_windows_are_range_partitioned(plan, as_on_a_cluster, name):
    outermost_window = re.search(r"windowspecdefinition\((\w+)", plan(name))
    assert outermost_window[1] == "_range"


def test_kpi_summary_has_no_joins(plan):
    assert not re.search("Join|Cartesian", plan("kpi_summary"))


def test_csv_normalization_fits_jit_limit_without_shuffle(spark, tmp_path, capsys):
    scan = read_csv(
        spark,
        write_landing_files(tmp_path, {"a.csv": ",".join(SOURCE_HEADERS.values())}),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        typed_df = with_period(with_revenue(normalize(scan.lines)))
        # The only exchange is the broadcast of the file headers.
        assert (
            get_physical_plan(typed_df).count("Exchange")
            == get_physical_plan(typed_df).count("BroadcastExchange")
            == 1
        )
        typed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_LIMIT
