"""Reports on product returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.lines import all_not_null, is_purchase, is_sale, is_sent_back
from tillroll.functions.money import ratio
from tillroll.operators.ordering import with_running_max
from tillroll.operators.skew import lookup_join, semi_join
from tillroll.storage.scratch import checkpoint


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Sum units sold and returned per stock code. The ratio can exceed 1 and is null if unsold."""
    units = col("quantity").cast("bigint")
    return (
        lines.filter(all_not_null("stock_code") & (is_sale() | is_sent_back()))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(when(is_sale(), units)).alias("units_sold"),
            sum_or_zero(when(is_sent_back(), -units)).alias("units_returned"),
        )
        .withColumn("return_ratio", ratio(col("units_returned"), col("units_sold")))
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return line to the customer's latest purchase of the product at or before it.

    This is an as-of join. It builds one row per customer, product and timestamp, then forward-fills
    the latest purchase, which avoids comparing each return with every purchase.
    Ties are broken by highest invoice number, then highest price.
    """
    keys = ["customer_id", "stock_code"]
    event_keys = [*keys, "invoice_date"]
    returns = checkpoint(
        lines.filter(is_sent_back()).select(*event_keys, "invoice_no", "quantity")
    )
    purchases = semi_join(lines.filter(is_purchase()), returns, keys).select(
        *event_keys, struct("invoice_date", "invoice_no", "unit_price").alias("sale")
    )
    events = (
        purchases.unionByName(returns, allowMissingColumns=True)
        .filter(all_not_null(*event_keys))
        .groupBy(*event_keys)
        .agg(F.max("sale").alias("sale"), count("quantity").alias("returns"))
    )
    forward_filled = with_running_max(events, keys, ["invoice_date"], col("sale"))
    matches = forward_filled.filter("returns > 0").drop("sale")
    return lookup_join(returns, matches, event_keys, "returns", "left").selectExpr(
        "invoice_no AS return_no",
        *keys,
        "invoice_date AS return_date",
        "quantity",
        "running.invoice_no AS sale_no",
        "running.invoice_date AS sale_date",
        "running.unit_price AS sale_price",
    )
