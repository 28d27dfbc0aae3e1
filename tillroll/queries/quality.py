"""Data quality queries on the loaded invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import quality
from tillroll.queries.sql import (
    LINES,
    MONEY_TOTAL,
    SALES,
    SOURCE_SELECT_LIST,
    SOURCE_OUTPUT_SELECT_LIST,
)
from tillroll.schema import SOURCE_COLUMNS
from tillroll.sources.tables import read_lines, read_sales


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of each source column."""
    return quality.column_profile(read_lines(spark, data_dir))


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS null_rows,
        count(DISTINCT {name}) AS distinct_values, coalesce(max(alike), 0) AS top_value_rows
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS alike FROM invoice_lines)
    """ for name in SOURCE_COLUMNS)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and their excess revenue. The reports do not deduplicate them."""
    return cast_decimals_to_double(
        quality.find_duplicate_lines(read_lines(spark, data_dir))
    )


DUPLICATE_LINES_SQL = f"""
SELECT {SOURCE_OUTPUT_SELECT_LIST}, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
    if(bool_or(is_sale), sum(amount) - min(amount), 0)::DOUBLE AS excess_revenue
FROM {LINES} GROUP BY {SOURCE_SELECT_LIST} HAVING count(*) > 1
"""


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one header row per invoice, flagging conflicting values across its lines."""
    return cast_decimals_to_double(quality.invoice_headers(read_lines(spark, data_dir)))


INVOICE_HEADERS_SQL = f"""
SELECT invoice_no, min(invoice_date) AS invoice_date,
    first(customer_id ORDER BY customer_lines DESC, customer_id) AS customer_id,
    first(country ORDER BY country_lines DESC, country) AS country,
    count(*) AS n_lines, coalesce(sum(amount), 0)::DOUBLE AS amount,
    bool_or(is_return) AS is_return,
    greatest(count(DISTINCT invoice_date), count(DISTINCT customer_id), count(DISTINCT country)) > 1
        AS has_conflict
FROM (
    SELECT *, count(customer_id) OVER (PARTITION BY invoice_no, customer_id) AS customer_lines,
        count(country) OVER (PARTITION BY invoice_no, country) AS country_lines
    FROM {LINES} WHERE invoice_no IS NOT NULL
)
GROUP BY invoice_no
"""


def net_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross revenue to net revenue for each month."""
    return cast_decimals_to_double(
        quality.net_revenue_reconciliation(read_lines(spark, data_dir))
    )


NET_REVENUE_RECONCILIATION_SQL = f"""
SELECT invoice_year, invoice_month,
    coalesce(sum(amount) FILTER (is_sale), 0)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (is_return AND NOT is_sale), 0)::DOUBLE AS returned_amount,
    coalesce(sum(amount) FILTER (NOT is_return AND NOT is_sale), 0)::DOUBLE AS other_amount,
    coalesce(sum(amount), 0)::DOUBLE AS net_amount,
    count(*) FILTER (is_sale AND is_return) AS both_lines,
    count(*) FILTER (NOT is_sale AND NOT is_return) AS neither_lines
FROM {LINES} GROUP BY ALL
"""


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing numbers in the invoice number sequence."""
    return quality.invoice_number_gaps(read_lines(spark, data_dir))


INVOICE_NUMBER_GAPS_SQL = r"""
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    number - first_missing AS missing
FROM (
    SELECT DISTINCT regexp_extract(invoice_no, '\d+')::BIGINT AS number
    FROM invoice_lines WHERE regexp_full_match(invoice_no, '[A-Za-z]?\d{1,18}')
)
QUALIFY missing > 0
"""


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's revenue ingested by 1, 7 and 30 days after month end."""
    return cast_decimals_to_double(
        quality.month_completeness(read_sales(spark, data_dir))
    )


MONTH_COMPLETENESS_SQL = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month_start, {MONEY_TOTAL} AS total_revenue,
    sum(if(waited <= 1, amount, 0)) FILTER (age >= 1)::DOUBLE / sum(amount)::DOUBLE AS landed_1d,
    sum(if(waited <= 7, amount, 0)) FILTER (age >= 7)::DOUBLE / sum(amount)::DOUBLE AS landed_7d,
    sum(if(waited <= 30, amount, 0)) FILTER (age >= 30)::DOUBLE / sum(amount)::DOUBLE AS landed_30d,
    max(greatest(waited, 0)) FILTER (age >= 30)::INT AS days_to_complete
FROM (
    SELECT *, received_at::DATE - last_day(invoice_date) AS waited,
        max(received_at) OVER ()::DATE - last_day(invoice_date) AS age
    FROM {SALES}
)
WHERE invoice_date IS NOT NULL GROUP BY month_start
"""
