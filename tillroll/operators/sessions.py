"""Sessionization of each customer's sales by inactivity gap.

Time is divided into buckets the length of the gap. A session cannot break inside a bucket, so sales
are pre-aggregated per bucket, and the window that detects session boundaries processes at most one
row per customer and bucket, regardless of how many lines the customer has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lit

from tillroll.functions.lines import all_not_null, time_bucket
from tillroll.functions.money import rounded_sum
from tillroll.operators.skew import lookup_join

SESSION_GAP = timedelta(minutes=30)


def visits(sales: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate sales by customer, time bucket and invoice. Per-batch results can be unioned."""
    bucket = time_bucket(col("invoice_date"), gap)
    return (
        sales.filter(all_not_null("customer_id", "invoice_date"))
        .groupBy("customer_id", bucket.alias("slot"), "invoice_no")
        .agg(
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
            count("*").alias("n_lines"),
            F.sum("revenue").alias("revenue"),
        )
    )


def sessions(visits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate :func:`visits` into sessions; inactivity longer than ``gap`` starts a new one."""
    keys = ["customer_id", "slot"]
    window = Window.partitionBy("customer_id").orderBy("slot")
    is_new_session = col("opens") > lag("closes").over(window) + lit(gap)
    session_ids = (
        visits.groupBy(*keys)
        .agg(
            F.min("first_sale").alias("opens"),
            F.max("last_sale").alias("closes"),
            count("*").alias("visits"),
        )
        .withColumn("follows_pause", is_new_session)
        .select(
            *keys, "visits", count_if("follows_pause").over(window).alias("session")
        )
    )
    return (
        lookup_join(visits, session_ids, keys, "visits")
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            count_distinct("invoice_no").alias("invoices"),
            F.sum("n_lines").alias("n_lines"),
            rounded_sum("revenue").alias("revenue"),
        )
        .drop("session")
    )
