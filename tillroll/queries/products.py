"""Product, pricing and returns queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import products, returns
from tillroll.queries.sql import LINES, SALES
from tillroll.sources.tables import read_lines, read_sales


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per normalized product code, aggregating sales across spelling variants."""
    return products.product_catalog(read_sales(spark, data_dir)).drop("n_lines")


PRODUCT_CATALOG_SQL = f"""
WITH spellings AS (
    SELECT nullif(trim(description, ' '), '') AS spelling,
        translate(trim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS product_code,
        count(*) AS n_lines, sum(quantity) AS units
    FROM {SALES} GROUP BY ALL
)
SELECT product_code,
    first(spelling ORDER BY spelling IS NULL, n_lines DESC, spelling) AS description,
    count(spelling) AS spellings, sum(units)::BIGINT AS units
FROM spellings WHERE product_code <> '' GROUP BY product_code
"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold in each country, including ties."""
    return products.top_products_per_country(read_sales(spark, data_dir))


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, stock_code, description, sum(quantity)::BIGINT AS total_cantidad,
    (rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC))::INT AS rank
FROM {SALES} WHERE country IS NOT NULL GROUP BY country, stock_code, description QUALIFY rank <= 10
"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product codes as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(products.product_abc(read_sales(spark, data_dir)))


PRODUCT_ABC_SQL = f"""
SELECT stock_code, own::DOUBLE AS revenue, running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN running - own < total * 0.8 THEN 'A' WHEN running - own < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT stock_code, sum(amount) AS own, sum(sum(amount)) OVER () AS total,
        sum(sum(amount)) OVER (ORDER BY sum(amount) DESC, stock_code) AS running
    FROM {SALES} WHERE stock_code IS NOT NULL GROUP BY stock_code
)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above 10x or below 0.1x the median price for their product code."""
    return cast_decimals_to_double(products.price_outliers(read_sales(spark, data_dir)))


PRICE_OUTLIERS_SQL = f"""
WITH medians AS (
    SELECT stock_code, (prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5 AS middle
    FROM (
        SELECT stock_code, list(unit_price::DECIMAL(28, 4) ORDER BY unit_price) AS prices,
            count(*) AS n
        FROM {SALES} GROUP BY stock_code
    )
)
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price::DOUBLE AS unit_price,
    middle::DOUBLE AS median_price
FROM {SALES} AS sales JOIN medians USING (stock_code)
WHERE sales.unit_price > middle * 10 OR sales.unit_price < middle * 0.1
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each product code as validity intervals."""
    return cast_decimals_to_double(products.price_history(read_sales(spark, data_dir)))


PRICE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT stock_code, sale_day, first(unit_price ORDER BY n DESC, unit_price) AS price
    FROM (
        SELECT stock_code, invoice_date::DATE AS sale_day, unit_price, count(*) AS n
        FROM {SALES} WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
    )
    GROUP BY stock_code, sale_day
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_day)
        - row_number() OVER (PARTITION BY stock_code, price ORDER BY sale_day) AS run
    FROM daily
)
SELECT stock_code, min(sale_day) AS valid_from,
    lead(min(sale_day)) OVER (PARTITION BY stock_code ORDER BY min(sale_day)) AS valid_to,
    price::DOUBLE AS unit_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, price, run
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units returned to units sold for each product code."""
    return returns.product_return_rates(read_lines(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""
SELECT stock_code, coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (is_return AND quantity < 0), 0)::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_ratio
FROM {LINES} WHERE stock_code IS NOT NULL AND (is_sale OR is_return AND quantity < 0)
GROUP BY stock_code
"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each return line to the customer's latest prior purchase of that product."""
    return cast_decimals_to_double(returns.match_returns(read_lines(spark, data_dir)))


RETURN_MATCHING_SQL = f"""
WITH
    returned AS (SELECT *, row_number() OVER () AS id FROM {LINES}
        WHERE is_return AND quantity < 0),
    bought AS (SELECT * FROM {SALES} WHERE NOT is_return AND invoice_no IS NOT NULL)
SELECT r.invoice_no AS return_no, r.customer_id, r.stock_code, r.invoice_date AS return_date,
    r.quantity, b.invoice_no AS sale_no, b.invoice_date AS sale_date,
    b.unit_price::DOUBLE AS sale_price
FROM returned AS r LEFT JOIN bought AS b
    ON r.customer_id = b.customer_id AND r.stock_code = b.stock_code
        AND b.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY r.id ORDER BY b.invoice_date DESC, b.invoice_no DESC, b.unit_price DESC) = 1
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from weekly units sold."""
    return products.price_elasticity(read_sales(spark, data_dir))
