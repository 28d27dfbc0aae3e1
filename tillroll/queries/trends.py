"""Revenue and customer trend queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import customers, trends
from tillroll.queries.sql import MONEY_TOTAL, SALES, exact_mean
from tillroll.sources.tables import read_sales


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, invoice and customer counts by country and period, with all subtotals."""
    return cast_decimals_to_double(trends.revenue_cube(read_sales(spark, data_dir)))


REVENUE_CUBE_SQL = f"""
SELECT CASE grouping(country, invoice_year, invoice_month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country_year' WHEN 3 THEN 'country'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all' END AS grain,
    country, invoice_year, invoice_month, {MONEY_TOTAL} AS total_revenue,
    count(DISTINCT [invoice_no]) AS invoices, count(DISTINCT customer_id) AS customers
FROM {SALES} GROUP BY CUBE (country), ROLLUP (invoice_year, invoice_month) HAVING count(*) > 0
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day moving average and month-to-date total."""
    return cast_decimals_to_double(
        trends.daily_revenue_trend(read_sales(spark, data_dir))
    )


DAILY_REVENUE_TREND_SQL = f"""
WITH daily AS (
    SELECT invoice_date::DATE AS sale_day, sum(amount) AS amount
    FROM {SALES} WHERE invoice_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM daily
)
SELECT sale_day, round(amount, 2)::DOUBLE AS revenue,
    {exact_mean("sum(amount) OVER seven_days", "count(*) OVER seven_days")} AS mean_7d,
    round(sum(amount) OVER (PARTITION BY last_day(sale_day) ORDER BY sale_day), 2)::DOUBLE
        AS month_to_date
FROM (SELECT sale_day, coalesce(amount, 0) AS amount FROM calendar LEFT JOIN daily USING (sale_day))
WINDOW seven_days AS (ORDER BY sale_day ROWS 6 PRECEDING)
"""


def country_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth ratios per country."""
    return cast_decimals_to_double(
        trends.country_month_growth(read_sales(spark, data_dir))
    )


COUNTRY_MONTH_GROWTH_SQL = f"""
WITH months AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS month_start, sum(amount) AS amount
    FROM {SALES} WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT m.country, m.month_start, round(m.amount, 2)::DOUBLE AS total_revenue,
    m.amount::DOUBLE / (sum(m.amount) OVER (PARTITION BY m.month_start))::DOUBLE AS month_share,
    m.amount::DOUBLE / month_ago.amount::DOUBLE AS month_ratio,
    m.amount::DOUBLE / year_ago.amount::DOUBLE AS year_ratio
FROM months AS m
LEFT JOIN months AS month_ago ON month_ago.country IS NOT DISTINCT FROM m.country
    AND month_ago.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months AS year_ago ON year_ago.country IS NOT DISTINCT FROM m.country
    AND year_ago.month_start + INTERVAL 12 MONTH = m.month_start
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(customers.rfm_scores(read_sales(spark, data_dir)))


CUSTOMER_RFM_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
        (max(max(invoice_date)::DATE) OVER () - max(invoice_date)::DATE)::INT AS recency_days,
        count(DISTINCT invoice_no) AS frequency, {MONEY_TOTAL} AS monetary
    FROM {SALES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY customer_id
)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort by months since first purchase."""
    return cast_decimals_to_double(
        customers.cohort_retention(read_sales(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM {SALES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INT AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, {MONEY_TOTAL} AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size
"""


def customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, with revenue by segment."""
    return cast_decimals_to_double(
        customers.customer_movements(read_sales(spark, data_dir))
    )


CUSTOMER_MOVEMENTS_SQL = f"""
WITH active AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month_start,
        sum(amount) AS amount
    FROM {SALES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new,
        EXISTS (FROM active WHERE customer_id = own.customer_id
            AND month_start + INTERVAL 1 MONTH = own.month_start) AS is_retained
    FROM active AS own
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM active
)
SELECT month_start, count(amount) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_retained) AS retained_customers,
    active_customers - new_customers - retained_customers AS returning_customers,
    lag(active_customers, 1, 0) OVER (ORDER BY month_start) - retained_customers
        AS lapsed_customers,
    round(sum(if(is_new, amount, 0)), 2)::DOUBLE AS new_revenue,
    round(sum(if(is_retained, amount, 0)), 2)::DOUBLE AS retained_revenue,
    round(sum(if(NOT (is_new OR is_retained), amount, 0)), 2)::DOUBLE AS returning_revenue
FROM calendar LEFT JOIN marked USING (month_start) GROUP BY month_start
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly YoY revenue change into volume, price, new and lost product effects."""
    return cast_decimals_to_double(
        trends.yoy_revenue_bridge(read_sales(spark, data_dir))
    )


REVENUE_BRIDGE_SQL = f"""
WITH codes AS (
    SELECT [stock_code] AS code, date_trunc('month', invoice_date)::DATE AS month_start,
        sum(quantity) AS units, sum(amount) AS amount
    FROM {SALES} WHERE invoice_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *,
        ((old_amount * 10000)::HUGEINT * units + 50 * old_units) // (100 * old_units) * 0.01
            AS at_old_price
    FROM codes FULL JOIN (
        SELECT code, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, units AS old_units,
            amount AS old_amount
        FROM codes
    ) USING (code, month_start)
), calendar AS (
    SELECT unnest(generate_series(
        min(month_start) + INTERVAL 1 YEAR, max(month_start), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM codes
)
SELECT month_start, coalesce(sum(old_amount), 0)::DOUBLE AS revenue_before,
    coalesce(sum(at_old_price - old_amount), 0)::DOUBLE AS volume_effect,
    coalesce(sum(amount - at_old_price), 0)::DOUBLE AS price_effect,
    coalesce(sum(amount) FILTER (old_amount IS NULL), 0)::DOUBLE AS new_products,
    coalesce(sum(-old_amount) FILTER (amount IS NULL), 0)::DOUBLE AS lost_products,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM calendar LEFT JOIN compared USING (month_start) GROUP BY month_start
"""
