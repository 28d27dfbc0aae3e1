"""Streaming queries that process all available invoice lines and return the persisted result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import cast_decimals_to_double
from tillroll.queries.sql import LINES, MONEY_TOTAL, SALES, exact_mean, exact_percentage
from tillroll.sources.tables import table_path
from tillroll.storage.scratch import new_scratch_path
from tillroll.streaming import reports
from tillroll.streaming.alerts import track_quick_returns
from tillroll.streaming.runner import read_invoice_line_stream
from tillroll.streaming.sessions import track_sessions
from tillroll.streaming.trending import track_trending_products


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, updating the totals with late-arriving lines."""
    return _run_streaming_report(spark, data_dir, reports.track_monthly_revenue)


MONTHLY_SALES_SQL = f"""
SELECT invoice_year, invoice_month, count(*) AS sales_rows, {MONEY_TOTAL} AS total_revenue
FROM {SALES} GROUP BY ALL
"""


def stream_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles incrementally by merging in each micro-batch."""
    return _run_streaming_report(spark, data_dir, reports.track_customer_profiles)


DATED_PROFILES_SQL = f"""
SELECT customer_id, {MONEY_TOTAL} AS gasto_total, count(invoice_no) AS num_transacciones,
    {exact_mean("sum(amount)", "count(*)")} AS ticket_promedio_cliente,
    max(invoice_date) AS last_sale
FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def stream_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of invoices that are returns for each country."""
    return _run_streaming_report(spark, data_dir, reports.track_return_rates)


COUNTRY_RETURN_RATES_SQL = f"""
SELECT country, count(*) AS total_facturas,
    count(*) FILTER (starts_with(invoice_no, 'C')) AS facturas_con_devolucion,
    {exact_percentage("facturas_con_devolucion", "total_facturas")} AS porcentaje_devolucion
FROM (SELECT DISTINCT country, invoice_no FROM invoice_lines) GROUP BY country
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product codes by units sold in each 7-day sliding window."""
    return _run_streaming_report(spark, data_dir, track_trending_products)


TRENDING_SQL = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, stock_code))::INT
        AS place,
    stock_code, sum(quantity)::BIGINT AS units
FROM (
    SELECT stock_code, quantity, invoice_date::DATE - unnest(range(7))::INT AS window_start
    FROM {SALES} WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
)
GROUP BY window_start, stock_code QUALIFY place <= 10
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's invoices using a 30-minute inactivity gap."""
    return _run_streaming_report(spark, data_dir, track_sessions)


CUSTOMER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, invoice_date > lag(invoice_date) OVER in_time + INTERVAL 30 MINUTE AS follows_pause
    FROM {SALES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date)
        AS pauses
    FROM marked
)
SELECT customer_id, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale,
    count(DISTINCT invoice_no) AS invoices, count(*) AS n_lines, {MONEY_TOTAL} AS revenue
FROM numbered GROUP BY customer_id, pauses
"""


def stream_quick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for purchases returned within 24 hours."""
    return _run_streaming_report(spark, data_dir, track_quick_returns)


QUICK_RETURNS_SQL = f"""
SELECT DISTINCT customer_id, stock_code, s.invoice_no AS sale_no, r.invoice_no AS return_no
FROM {SALES} AS s JOIN {LINES} AS r USING (customer_id, stock_code)
WHERE s.invoice_no IS NOT NULL AND NOT s.is_return AND r.is_return AND r.quantity < 0
    AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOUR
"""


def _run_streaming_report(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    output_dir = new_scratch_path(spark, start_query.__name__)
    start_query(
        read_invoice_line_stream(spark, table_path(data_dir, "invoice_lines")),
        output_dir,
    ).awaitTermination()
    return cast_decimals_to_double(reports.read_report(spark, output_dir))
