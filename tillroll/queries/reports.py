"""Standard business reports, each computed directly from the invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import reports
from tillroll.queries.sql import LINES, MONEY_TOTAL, SALES, exact_mean, exact_percentage
from tillroll.sources.tables import read_lines, read_sales


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, sale and return lines."""
    return reports.row_counts(read_lines(spark, data_dir))


ROW_COUNTS_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (is_sale) AS sales_rows,
    count(*) FILTER (is_return) AS return_rows
FROM {LINES}
"""


def invoice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoice numbers in ascending order."""
    return reports.invoice_list(read_lines(spark, data_dir))


INVOICE_LIST_SQL = (
    "SELECT DISTINCT invoice_no FROM invoice_lines ORDER BY invoice_no NULLS FIRST"
)


def invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of invoices, including returns."""
    return reports.invoice_count(read_lines(spark, data_dir))


INVOICE_COUNT_SQL = f"SELECT count(*) AS total_facturas FROM ({INVOICE_LIST_SQL})"


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of invoices that are returns."""
    return cast_decimals_to_double(reports.return_rate(read_lines(spark, data_dir)))


RETURN_RATE_SQL = f"""
SELECT count(*) AS total_facturas,
    count(*) FILTER (starts_with(invoice_no, 'C')) AS facturas_con_devolucion,
    {exact_percentage("facturas_con_devolucion", "total_facturas")} AS porcentaje_devolucion
FROM ({INVOICE_LIST_SQL})
"""


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of customers with at least one purchase."""
    return reports.customer_count(read_sales(spark, data_dir))


CUSTOMER_COUNT_SQL = (
    f"SELECT count(DISTINCT customer_id) AS clientes_unicos FROM {SALES}"
)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue across all sales."""
    return cast_decimals_to_double(reports.total_revenue(read_sales(spark, data_dir)))


TOTAL_REVENUE_SQL = f"SELECT {MONEY_TOTAL} AS ingreso_total FROM {SALES}"


def product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product, sorted by units descending."""
    return reports.product_volume(read_sales(spark, data_dir))


PRODUCT_VOLUME_SQL = f"""
SELECT stock_code, description, sum(quantity)::BIGINT AS total_cantidad
FROM {SALES} GROUP BY ALL
ORDER BY total_cantidad DESC, stock_code NULLS FIRST, description NULLS FIRST
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return reports.top_products(read_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"{PRODUCT_VOLUME_SQL} LIMIT 10"


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per known customer, sorted by spend descending."""
    return cast_decimals_to_double(reports.customer_spend(read_sales(spark, data_dir)))


CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, {MONEY_TOTAL} AS total_compras
FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY total_compras DESC, customer_id
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend."""
    return cast_decimals_to_double(reports.top_customers(read_sales(spark, data_dir)))


TOP_CUSTOMERS_SQL = f"{CUSTOMER_SPEND_SQL} LIMIT 10"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 countries by revenue, excluding the home market."""
    return cast_decimals_to_double(reports.top_countries(read_sales(spark, data_dir)))


TOP_COUNTRIES_SQL = f"""
SELECT country, {MONEY_TOTAL} AS total_revenue
FROM {SALES} WHERE country <> 'United Kingdom' GROUP BY ALL
ORDER BY total_revenue DESC, country LIMIT 5
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month, sorted by revenue descending."""
    return cast_decimals_to_double(reports.monthly_revenue(read_sales(spark, data_dir)))


MONTHLY_REVENUE_SQL = f"""
SELECT invoice_year, invoice_month, {MONEY_TOTAL} AS total_revenue
FROM {SALES} GROUP BY ALL
ORDER BY total_revenue DESC, invoice_year NULLS FIRST, invoice_month
"""


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 months by revenue."""
    return cast_decimals_to_double(reports.top_months(read_sales(spark, data_dir)))


TOP_MONTHS_SQL = f"{MONTHLY_REVENUE_SQL} LIMIT 12"


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total sales amount per invoice."""
    return cast_decimals_to_double(reports.invoice_totals(read_sales(spark, data_dir)))


INVOICE_TOTALS_SQL = (
    f"SELECT invoice_no, {MONEY_TOTAL} AS total_factura FROM {SALES} GROUP BY ALL"
)


def ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum invoice total."""
    return cast_decimals_to_double(
        reports.ticket_stats(reports.invoice_totals(read_sales(spark, data_dir)))
    )


TICKET_STATS_SQL = f"""
SELECT {exact_mean("sum(ticket)", "count(*)")} AS ticket_promedio,
    min(ticket)::DOUBLE AS ticket_minimo, max(ticket)::DOUBLE AS ticket_maximo
FROM (SELECT round(sum(amount), 2) AS ticket FROM {SALES} GROUP BY invoice_no)
"""


def invoice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product lines on each invoice."""
    return reports.invoice_sizes(read_sales(spark, data_dir))


INVOICE_SIZES_SQL = f"""
SELECT invoice_no, count(stock_code) AS num_productos FROM {SALES} GROUP BY ALL
"""


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean number of product lines per invoice."""
    return cast_decimals_to_double(
        reports.basket_stats(reports.invoice_sizes(read_sales(spark, data_dir)))
    )


BASKET_STATS_SQL = f"""
SELECT min(num_productos) AS min_productos, max(num_productos) AS max_productos,
    {exact_mean("sum(num_productos)", "count(*)")} AS avg_productos
FROM ({INVOICE_SIZES_SQL})
"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend, line count and mean line amount per known customer."""
    return cast_decimals_to_double(
        reports.customer_profile(read_sales(spark, data_dir))
    )


CUSTOMER_PROFILE_SQL = f"""
SELECT customer_id, {MONEY_TOTAL} AS gasto_total, count(invoice_no) AS num_transacciones,
    {exact_mean("sum(amount)", "count(*)")} AS ticket_promedio_cliente
FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to customer profiles, dropping sales with no customer ID."""
    return cast_decimals_to_double(reports.enrich_sales(read_sales(spark, data_dir)))


SALES_ENRICHED_SQL = f"""
SELECT customer_id, invoice_no, stock_code, description, quantity, unit_price::DOUBLE AS unit_price,
    amount::DOUBLE AS revenue, gasto_total, num_transacciones, ticket_promedio_cliente
FROM {SALES} AS sales JOIN ({CUSTOMER_PROFILE_SQL}) AS profile USING (customer_id)
"""


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a rank and row number by total spend descending."""
    profile_df = reports.customer_profile(read_sales(spark, data_dir))
    rank_columns = {name: col(name).cast("int") for name in ("rank", "row_number")}
    return cast_decimals_to_double(
        reports.rank_customers(profile_df).withColumns(rank_columns)
    )


CUSTOMER_RANKING_SQL = f"""
SELECT *, (rank() OVER (ORDER BY gasto_total DESC))::INT AS rank,
    (row_number() OVER (ORDER BY gasto_total DESC, customer_id))::INT AS row_number
FROM ({CUSTOMER_PROFILE_SQL}) ORDER BY row_number
"""


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rows of the customer ranking without ranking all customers."""
    profile_df = reports.customer_profile(read_sales(spark, data_dir))
    return cast_decimals_to_double(reports.top_ranked_customers(profile_df))


TOP_RANKED_CUSTOMERS_SQL = f"{CUSTOMER_RANKING_SQL} LIMIT 15"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs as a single row."""
    return cast_decimals_to_double(reports.kpi_summary(read_lines(spark, data_dir)))


KPI_SUMMARY_SQL = f"""
WITH best_product AS ({PRODUCT_VOLUME_SQL} LIMIT 1),
    best_customer AS ({CUSTOMER_SPEND_SQL} LIMIT 1),
    best_month AS ({MONTHLY_REVENUE_SQL} LIMIT 1),
    baskets AS ({BASKET_STATS_SQL})
SELECT ({INVOICE_COUNT_SQL}) AS invoices,
    ({CUSTOMER_COUNT_SQL}) AS customers,
    ({TOTAL_REVENUE_SQL}) AS revenue,
    (SELECT description FROM best_product) AS top_product,
    (SELECT total_cantidad FROM best_product) AS top_product_units,
    (SELECT customer_id FROM best_customer) AS top_customer,
    (SELECT total_compras FROM best_customer) AS top_customer_spend,
    (SELECT ticket_promedio FROM ({TICKET_STATS_SQL})) AS avg_ticket,
    (SELECT min_productos FROM baskets) AS min_basket,
    (SELECT max_productos FROM baskets) AS max_basket,
    (SELECT avg_productos FROM baskets) AS avg_basket,
    (SELECT printf('%04d-%02d', invoice_year, invoice_month) FROM best_month) AS top_month,
    (SELECT total_revenue FROM best_month) AS top_month_revenue,
    (SELECT porcentaje_devolucion FROM ({RETURN_RATE_SQL})) AS return_pct
"""
