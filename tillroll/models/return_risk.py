"""Predict, at order time, the probability that part of an order will be returned."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    log,
    log1p,
    nvl,
    pmod,
    when,
)

from tillroll.functions.lines import (
    all_not_null,
    is_purchase,
    is_sent_back,
    time_bucket,
    timestamp_ntz_literal,
)
from tillroll.models.linear import fit_logistic
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.operators.skew import sparse_lookup_join, store_summary
from tillroll.storage.scratch import checkpoint, spool

RETURN_WINDOW = timedelta(hours=720)
ORDER_KEYS = ["invoice_no", "customer_id"]
FEATURES = (
    "customer_rate",
    "summed_rate",
    "worst_rate",
    "codes",
    "value",
    "most_units",
)

_NUM_FOLDS = 5
# Smoothing priors: pseudo-counts given to the global rate in customer and stock code return rates.
_CUSTOMER_PRIOR = 4
_CODE_PRIOR = 50


def predict_returns(
    lines: DataFrame, cutoff: date, window: timedelta = RETURN_WINDOW
) -> DataFrame:
    """Compute the return probability and actual outcome of each order on or after the cutoff.

    The model is trained on orders whose return window closed before the cutoff. Its features are
    the historical return rates of the customer and the ordered stock codes, and the order size.
    """
    lines = lines.filter(all_not_null(*ORDER_KEYS, "stock_code", "invoice_date"))
    items = spool(
        _with_return_label(_select_order_lines(lines, cutoff, window), lines, window)
    )

    items_with_rate = _with_return_rate(items, "stock_code", _CODE_PRIOR)
    orders = checkpoint(
        items_with_rate.groupBy(*ORDER_KEYS, "is_past").agg(
            bool_or("returned").alias("returned"),
            log(F.sum("rate")).alias("summed_rate"),
            log(F.max("rate")).alias("worst_rate"),
            log(count("*")).alias("codes"),
            log1p(F.sum("value")).alias("value"),
            log(F.max("units")).alias("most_units"),
        )
    )
    orders = checkpoint(
        _with_return_rate(orders, "customer_id", _CUSTOMER_PRIOR).withColumn(
            "customer_rate", log("rate")
        )
    )
    model = fit_logistic(orders.filter("is_past"), FEATURES, col("returned"))
    return orders.filter(~col("is_past")).select(
        *ORDER_KEYS, model.probability().alias("return_probability"), "returned"
    )


def _select_order_lines(lines: DataFrame, cutoff: date, window: timedelta) -> DataFrame:
    """Select the order lines for training (``is_past``) and scoring, with their order timestamp."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    ordered_at = col("ordered_at")
    purchases = lines.filter(is_purchase()).select(
        *ORDER_KEYS,
        "stock_code",
        "invoice_date",
        col("quantity").alias("units"),
        (col("quantity") * col("unit_price").cast("double")).alias("value"),
    )
    # Only orders whose lines have different timestamps need a lookup for the order timestamp.
    order_times = (
        purchases.groupBy(*ORDER_KEYS)
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            F.max("invoice_date").alias("completed_at"),
            count("*").alias("n_lines"),
        )
        .filter("ordered_at < completed_at")
        .drop("completed_at")
    )
    is_past = (ordered_at + lit(window) < cutoff_ts) & (col("invoice_date") < cutoff_ts)
    return (
        sparse_lookup_join(purchases, order_times, ORDER_KEYS, "n_lines")
        .withColumn("ordered_at", coalesce(ordered_at, "invoice_date"))
        .filter(is_past | (ordered_at >= cutoff_ts))
        .select(
            *ORDER_KEYS,
            "stock_code",
            "units",
            "value",
            ordered_at,
            is_past.alias("is_past"),
        )
    )


def _with_return_label(
    items: DataFrame, lines: DataFrame, window: timedelta
) -> DataFrame:
    """Add ``returned``: whether the customer returned the product within ``window`` of the order.

    With time buckets of that length, only two returns matter: the last in the order's bucket and
    the first in the next. Each item therefore joins to at most one row, regardless of the number of
    returns. A Bloom filter lets items that the customer never returned skip the shuffle.
    """
    join_keys = ["customer_id", "stock_code", "slot"]
    returned_at = col("invoice_date")
    ordered_at = col("ordered_at")
    offset = col("ahead")
    nearest_returns = spool(
        lines.filter(is_sent_back())
        .withColumn("ahead", explode(lit([0, 1])))
        .withColumn("slot", time_bucket(returned_at, window) - offset)
        .groupBy(*join_keys)
        .agg(
            F.max(when(offset == 0, returned_at)).alias("last_here"),
            F.min(when(offset == 1, returned_at)).alias("first_next"),
        )
    )
    in_window = (col("last_here") >= ordered_at) | (
        col("first_next") <= ordered_at + lit(window)
    )
    candidates, unmatched = split_by_bloom_filter(
        items, nearest_returns, ["customer_id", "stock_code"]
    )
    return (
        candidates.withColumn("slot", time_bucket(ordered_at, window))
        .join(nearest_returns, join_keys, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            *items.drop("ordered_at").columns,
            in_window.eqNullSafe(True).alias("returned"),
        )
    )


def _with_return_rate(df: DataFrame, key: str, prior_weight: int) -> DataFrame:
    """Add ``rate``, the smoothed return rate of the training rows with the same key.

    Training rows use out-of-fold target encoding, with folds assigned by order. Otherwise a row's
    own label would leak into its rate, and the model would overweight the feature.
    """
    is_past = col("is_past")
    returned = col("returned")
    df = df.withColumn("fold", when(is_past, pmod(F.hash(*ORDER_KEYS), _NUM_FOLDS)))
    in_fold = [col("fold") == fold for fold in range(_NUM_FOLDS)]
    key_counts = store_summary(
        df.groupBy(key).agg(
            count("*").alias("n_rows"),
            count_if(is_past).alias("seen"),
            count_if(is_past & returned).alias("hits"),
            array(*[count_if(fold) for fold in in_fold]).alias("seen_by_fold"),
            array(*[count_if(fold & returned) for fold in in_fold]).alias(
                "hits_by_fold"
            ),
        ),
        [key],
        "n_rows",
    )
    global_rate = (
        key_counts.rows.agg((F.sum("hits") + 1) / (F.sum("seen") + 2)).first()[0] or 0.5
    )

    def count_out_of_fold(count_col: str) -> Column:
        return col(count_col) - nvl(get(f"{count_col}_by_fold", "fold"), lit(0))

    rate = (count_out_of_fold("hits") + prior_weight * global_rate) / (
        count_out_of_fold("seen") + prior_weight
    )
    return key_counts.join_onto(df).select(*df.columns, rate.alias("rate"))
