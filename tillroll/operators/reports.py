"""Standard business reports.

A ``sales`` argument is the output of :func:`tillroll.operators.lines.filter_sales`. Revenue is
gross: returns are never subtracted. Lines are not deduplicated, strings are compared exactly, and
a null key forms its own group, except that guests are not counted as a customer. Measures keep the
Spanish column names that report consumers know them by.

Reports on ``sales`` that need only revenue give the same result on sales pre-aggregated at a finer
grain, so a job that writes many of them can scan the lines once per grouping key.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    rank,
    row_number,
    struct,
    when,
)

from tillroll.functions.lines import is_return, is_sale, month_label, revenue
from tillroll.functions.money import percentage, round_money, rounded_mean, rounded_sum
from tillroll.operators import lines as line_ops
from tillroll.operators.ordering import sort_by_measure_desc, top_k, with_rank
from tillroll.operators.skew import store_summary
from tillroll.schema import HOME_COUNTRY, PERIOD_COLUMNS, PRODUCT_COLUMNS, RETURN_PREFIX

PROFILE_COLUMNS = (
    "customer_id",
    "gasto_total",
    "num_transacciones",
    "ticket_promedio_cliente",
)
KPI_COLUMNS = (
    "invoices",
    "customers",
    "revenue",
    "top_product",
    "top_product_units",
    "top_customer",
    "top_customer_spend",
    "avg_ticket",
    "min_basket",
    "max_basket",
    "avg_basket",
    "top_month",
    "top_month_revenue",
    "return_pct",
)


def row_counts(lines: DataFrame) -> DataFrame:
    """Count total, sale and return lines in a single pass, to validate a load."""
    return lines.agg(
        count("*").alias("raw_rows"),
        count_if(is_sale()).alias("sales_rows"),
        count_if(is_return()).alias("return_rows"),
    )


def invoice_list(lines: DataFrame) -> DataFrame:
    """List distinct invoice numbers, including returns, sorted lexicographically, null first."""
    return lines.select("invoice_no").distinct().orderBy("invoice_no")


def invoice_count(lines: DataFrame) -> DataFrame:
    """Return the exact distinct invoice count. Null invoice numbers count as one invoice."""
    return lines.select("invoice_no").distinct().agg(count("*").alias("total_facturas"))


def return_rate(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Compute return invoices as a percentage of all invoices, including returns."""
    return count_returns(lines.select("invoice_no").distinct(), prefix=prefix)


def count_returns(
    invoices: DataFrame, *keys: str, prefix: str = RETURN_PREFIX
) -> DataFrame:
    """Compute the return rate per group. Expects one row per invoice within each group."""
    total_count = count("*")
    return_count = count_if(is_return(prefix))
    return invoices.groupBy(*keys).agg(
        total_count.alias("total_facturas"),
        return_count.alias("facturas_con_devolucion"),
        percentage(return_count, total_count).alias("porcentaje_devolucion"),
    )


def customer_count(sales: DataFrame) -> DataFrame:
    """Return the exact distinct count of customers with a purchase."""
    return sales.agg(count_distinct("customer_id").alias("clientes_unicos"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return gross revenue, which is null if there are no sales."""
    return sales.agg(rounded_sum("revenue").alias("ingreso_total"))


def product_volume(sales: DataFrame) -> DataFrame:
    """Sum units per product, highest first. Spelling variants of a code are separate products."""
    units = sales.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("quantity").alias("total_cantidad")
    )
    return sort_by_measure_desc(units, "total_cantidad", PRODUCT_COLUMNS)


def customer_spend(sales: DataFrame) -> DataFrame:
    """Sum spend per customer, highest first."""
    by_customer = line_ops.filter_known_customers(sales).groupBy("customer_id")
    spend = by_customer.agg(rounded_sum("revenue").alias("total_compras"))
    return sort_by_measure_desc(spend, "total_compras", ["customer_id"])


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue per calendar month, highest first."""
    monthly = sales.groupBy(*PERIOD_COLUMNS).agg(
        rounded_sum("revenue").alias("total_revenue")
    )
    return sort_by_measure_desc(monthly, "total_revenue", PERIOD_COLUMNS)


def top_countries(sales: DataFrame, home: str = HOME_COUNTRY, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by revenue, excluding the ``home`` country."""
    by_country = line_ops.exclude_country(sales, home).groupBy("country")
    totals = by_country.agg(rounded_sum("revenue").alias("total_revenue"))
    return top_k(totals, "total_revenue", ["country"], k)


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    return product_volume(sales).limit(k)


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend."""
    return customer_spend(sales).limit(k)


def top_months(sales: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` months by revenue."""
    return monthly_revenue(sales).limit(k)


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Sum sales revenue per invoice."""
    return sales.groupBy("invoice_no").agg(
        rounded_sum("revenue").alias("total_factura")
    )


def invoice_sizes(sales: DataFrame) -> DataFrame:
    """Count lines with a stock code per invoice (not units or distinct products)."""
    return sales.groupBy("invoice_no").agg(count("stock_code").alias("num_productos"))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Compute each invoice's total and size in one shuffle; both are null if it has no sales."""
    has_code = col("stock_code").isNotNull().cast("int")
    return lines.groupBy("invoice_no").agg(
        rounded_sum(when(is_sale(), revenue())).alias("total_factura"),
        F.sum(when(is_sale(), has_code)).alias("num_productos"),
    )


def ticket_stats(totals: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of the already rounded :func:`invoice_totals`."""
    return totals.agg(
        _mean("total_factura").alias("ticket_promedio"),
        F.min("total_factura").alias("ticket_minimo"),
        F.max("total_factura").alias("ticket_maximo"),
    )


def basket_stats(sizes: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean of :func:`invoice_sizes`."""
    return sizes.agg(
        F.min("num_productos").alias("min_productos"),
        F.max("num_productos").alias("max_productos"),
        _mean("num_productos").alias("avg_productos"),
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Return the :func:`customer_profile` columns plus ``sales_rows`` and ``last_sale``."""
    return (
        line_ops.filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(
            rounded_sum("revenue").alias("gasto_total"),
            count("invoice_no").alias("num_transacciones"),
            rounded_mean(F.sum("revenue"), count("*")).alias("ticket_promedio_cliente"),
            count("*").alias("sales_rows"),
            F.max("invoice_date").alias("last_sale"),
        )
    )


def customer_profile(sales: DataFrame) -> DataFrame:
    """Compute each customer's spend, count of lines with an invoice number, and mean line value.

    Despite their names, ``num_transacciones`` and ``ticket_promedio_cliente`` are computed over
    lines, not invoices.
    """
    return customer_summary(sales).select(*PROFILE_COLUMNS)


def rank_customers(profiles: DataFrame) -> DataFrame:
    """Assign each customer a rank and row number by rounded spend, highest first."""
    ranked = with_rank(
        profiles.select(*PROFILE_COLUMNS), "gasto_total", ["customer_id"]
    )
    return ranked.orderBy("row_number")


def top_ranked_customers(profiles: DataFrame, k: int = 15) -> DataFrame:
    """Return the first ``k`` rows of :func:`rank_customers` without ranking all customers."""
    by_spend = desc("gasto_total")
    top_ranked = top_k(profiles, "gasto_total", ["customer_id"], k).select(
        *PROFILE_COLUMNS,
        rank().over(Window.orderBy(by_spend)).alias("rank"),
        row_number().over(Window.orderBy(by_spend, "customer_id")).alias("row_number"),
    )
    return top_ranked.orderBy("row_number")


def enrich_sales(sales: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Join each known customer's sales to their profile, sorted by customer.

    ``customers`` is an optional precomputed :func:`customer_summary` of the same sales.
    """
    if customers is None:
        customers = customer_summary(sales)
    profiles = customers.select(*PROFILE_COLUMNS, "sales_rows")
    facts = line_ops.filter_known_customers(sales).select(
        "customer_id", "invoice_no", *PRODUCT_COLUMNS, "quantity", "unit_price"
    )
    enriched = store_summary(profiles, ["customer_id"], "sales_rows").sorted_join_onto(
        facts
    )
    return line_ops.with_revenue(enriched).select(
        *facts.columns, "revenue", *PROFILE_COLUMNS[1:]
    )


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Return the headline KPIs as one row. On empty input, counts are 0 and other KPIs are null."""
    sales = line_ops.filter_sales(lines)
    return headline(
        invoices=invoice_summary(lines),
        customers=customer_profile(sales),
        products=product_volume(sales),
        sales=sales,
    )


def headline(
    invoices: DataFrame, customers: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build :func:`kpi_summary` from an invoice summary, customer profiles and product volumes."""
    monthly = sales.groupBy(*PERIOD_COLUMNS).agg(F.sum("revenue").alias("revenue"))
    month_revenue = round_money("revenue")
    label = month_label(col("invoice_year"), col("invoice_month"))
    kpis = combine_single_row_reports(
        invoices.agg(
            count("*").alias("invoices"),
            _mean("total_factura").alias("avg_ticket"),
            F.min("num_productos").alias("min_basket"),
            F.max("num_productos").alias("max_basket"),
            _mean("num_productos").alias("avg_basket"),
            percentage(count_if(is_return()), count("*")).alias("return_pct"),
        ),
        customers.agg(
            count("*").alias("customers"),
            _top_value_by("customer_id", col("gasto_total"), ["customer_id"]).alias(
                "top_customer"
            ),
            F.max("gasto_total").alias("top_customer_spend"),
        ),
        top_k(products, "total_cantidad", PRODUCT_COLUMNS, 1).select(
            col("description").alias("top_product"),
            col("total_cantidad").alias("top_product_units"),
        ),
        monthly.agg(
            rounded_sum("revenue").alias("revenue"),
            _top_value_by(label, month_revenue, PERIOD_COLUMNS).alias("top_month"),
            F.max(month_revenue).alias("top_month_revenue"),
        ),
    )
    return kpis.select(*KPI_COLUMNS)


def combine_single_row_reports(*reports: DataFrame) -> DataFrame:
    """Combine reports with disjoint columns and at most one row each into exactly one row."""
    unioned = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def _mean(column: str) -> Column:
    return rounded_mean(F.sum(column), count(column))


def _top_value_by(value: Column | str, measure: Column, keys: Sequence[str]) -> Column:
    return min_by(value, struct(-measure, *keys))
