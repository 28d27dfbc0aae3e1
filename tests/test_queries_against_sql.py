"""Check every batch query that has reference SQL against it on real, messy and empty tables."""

import inspect

import pytest

from tests.support import assert_matches_sql
from tillroll.cli import available_queries

SQL_CASES = {
    name: (query, sql)
    for name, query in available_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {
    "invoice_list",
    "product_volume",
    "customer_spend",
    "monthly_revenue",
    "customer_ranking",
    "top_countries",
    "top_products",
    "top_customers",
    "top_months",
    "top_ranked_customers",
}

parametrize_queries = pytest.mark.parametrize("name", SQL_CASES)


def assert_query_matches_sql(spark, folder, name):
    query, sql = SQL_CASES[name]
    assert_matches_sql(
        query(spark, folder), folder, sql, ordered=name in ORDERED_QUERIES
    )


@parametrize_queries
def test_matches_sql_on_test_tables(spark, small_dir, name):
    assert_query_matches_sql(spark, small_dir, name)


@parametrize_queries
def test_matches_sql_on_messy_and_skewed_data(spark, messy_dir, as_on_a_cluster, name):
    assert_query_matches_sql(spark, messy_dir, name)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, empty_dir, name)
