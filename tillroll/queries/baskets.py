"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import itemsets, network, pairs, similarity
from tillroll.baskets.items import build_baskets
from tillroll.queries.sql import SALES
from tillroll.sources.tables import read_sales

_ITEMS_CTE = f"""items AS (
    SELECT DISTINCT invoice_no, stock_code FROM {SALES}
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
)"""
_BASKET_COUNT_SUBQUERY = "(SELECT count(DISTINCT invoice_no) FROM items)"
_PAIRS_CTE = """counted AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM items
), pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, a.n AS n_a, b.n AS n_b,
        count(*) AS baskets
    FROM counted AS a JOIN counted AS b
        ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
)"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least ten baskets, with confidence and lift."""
    return pairs.basket_pairs(build_baskets(read_sales(spark, data_dir)))


BASKET_PAIRS_SQL = f"""
WITH {_ITEMS_CTE}, {_PAIRS_CTE}
SELECT code_a, code_b, baskets, baskets / n_a AS confidence_ab, baskets / n_b AS confidence_ba,
    baskets * {_BASKET_COUNT_SUBQUERY} / (n_a * n_b) AS lift
FROM pairs WHERE baskets >= 10
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets with at least 0.5% support that occur in at least ten baskets."""
    return itemsets.frequent_itemsets(build_baskets(read_sales(spark, data_dir)))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ITEMS_CTE}, held AS (
    SELECT DISTINCT invoice_no, []::VARCHAR[] AS codes FROM items
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code)
    FROM held JOIN items USING (invoice_no)
    WHERE len(codes) = 0 OR stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= greatest(10, {_BASKET_COUNT_SUBQUERY} * 0.005)
)
SELECT codes, len(codes)::INT AS n_codes, count(*) AS baskets, count(*) / {_BASKET_COUNT_SUBQUERY} AS support
FROM held WHERE len(codes) > 0 GROUP BY codes
"""


def similar_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice pairs with five or more products each and Jaccard similarity of at least 0.8."""
    return similarity.similar_invoices(read_sales(spark, data_dir))


SIMILAR_INVOICES_SQL = f"""
WITH {_ITEMS_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY invoice_no) AS size FROM items QUALIFY size >= 5
)
SELECT a.invoice_no AS invoice_a, b.invoice_no AS invoice_b, count(*) AS shared_codes,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.stock_code = b.stock_code AND a.invoice_no < b.invoice_no
WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.invoice_no, b.invoice_no, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of strong co-purchase edges."""
    return network.product_families(build_baskets(read_sales(spark, data_dir)))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_ITEMS_CTE}, {_PAIRS_CTE}, links AS (
    SELECT unnest([code_a, code_b]) AS stock_code, unnest([code_b, code_a]) AS other
    FROM pairs WHERE baskets >= 5 AND 3 * baskets >= least(n_a, n_b)
), reached AS (
    SELECT DISTINCT stock_code, stock_code AS origin FROM items
    UNION
    SELECT other, origin FROM reached JOIN links USING (stock_code) WHERE origin < other
)
SELECT stock_code, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY stock_code
"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return network.product_centrality(build_baskets(read_sales(spark, data_dir)))
