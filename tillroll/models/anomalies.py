"""Flag invoices that are anomalous for their customer, for review before reports are published."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    hour,
    lit,
    log,
    log1p,
    minute,
    nvl,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.lines import all_not_null
from tillroll.functions.money import rounded_sum
from tillroll.operators.products import price_levels
from tillroll.operators.skew import lookup_join
from tillroll.storage.scratch import checkpoint, run_with_metrics

INVOICE_KEYS = ["invoice_no", "customer_id"]

# Invoice features, each mapped to its minimum standard deviation.
TRAITS = {
    "value": 0.25,  # log of revenue
    "lines": 0.25,  # log of line count
    "quantity": 0.25,  # log of maximum quantity
    "price": 0.25,  # maximum absolute log ratio of a price to its stock code's median
    "products": 0.15,  # fraction of lines whose code the customer bought on no other invoice
    "timing": 1.0,  # hour of the day
}
# Weight of the population prior in each customer's baseline, as a number of invoices.
PRIOR_INVOICES = 3


def score_invoices(sales: DataFrame, review_threshold: float = 4.0) -> DataFrame:
    """Return feature z-scores and an anomaly score per non-null invoice number and customer.

    Each ``<feature>_z`` is a z-score against the customer's other invoices, smoothed with a
    population prior, so guests and new customers are compared with the population.
    ``anomaly_score`` is the Euclidean norm of the six z-scores. ``main_reason`` is the feature with
    the largest absolute z-score, and ``needs_review`` is true if that reaches ``review_threshold``.
    """
    stat_exprs = [array(avg(name), var_pop(name)) for name in TRAITS]
    invoices, population_stats = run_with_metrics(
        checkpoint,
        _compute_invoice_features(sales.filter(all_not_null("invoice_no"))),
        *stat_exprs,
    )
    customer_stats = (
        invoices.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_invoices"), *[_moments(name) for name in TRAITS])
    )
    invoices_with_stats = lookup_join(
        invoices, customer_stats, ["customer_id"], "n_invoices", "left"
    )

    z_scores = {
        f"{name}_z": _leave_one_out_z_score(name, mean or 0.0, variance or 0.0)
        for name, (mean, variance) in zip(TRAITS, population_stats)
    }
    max_deviation = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("by"), lit(name).alias("trait"))
            for name in TRAITS
        ]
    )
    sum_of_squares = functools.reduce(
        operator.add, (F.pow(name, 2) for name in z_scores)
    )
    return invoices_with_stats.withColumns(z_scores).select(
        *INVOICE_KEYS,
        "invoice_date",
        "revenue",
        sqrt(sum_of_squares).alias("anomaly_score"),
        max_deviation["trait"].alias("main_reason"),
        (max_deviation["by"] >= review_threshold).alias("needs_review"),
        *z_scores,
    )


def _compute_invoice_features(sales: DataFrame) -> DataFrame:
    lines = sales.select(
        *INVOICE_KEYS, "stock_code", "invoice_date", "quantity", "unit_price", "revenue"
    )
    price_ratio = col("unit_price").cast("double") / col("median_price").cast("double")
    totals = (
        lookup_join(lines, price_levels(sales), ["stock_code"], "n_lines", "left")
        .groupBy(*INVOICE_KEYS)
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            rounded_sum("revenue").alias("revenue"),
            F.count("stock_code").alias("coded_lines"),
            log(F.count("*")).alias("lines"),
            log(F.max("quantity")).alias("quantity"),
            F.max(F.abs(log(price_ratio))).alias("price"),
        )
    )
    one_off_counts = (
        sales.filter(all_not_null("customer_id", "stock_code"))
        .groupBy("customer_id", "stock_code")
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.max("invoice_no").alias("last_invoice"),
            F.count("*").alias("n_lines"),
        )
        .filter(col("invoice_no") == col("last_invoice"))
        .groupBy(*INVOICE_KEYS)
        .agg(F.sum("n_lines").alias("one_off_lines"))
    )
    one_off_ratio = try_divide(nvl("one_off_lines", lit(0)), "coded_lines")
    return totals.join(one_off_counts, INVOICE_KEYS, "left").withColumns(
        {
            "value": log1p("revenue"),
            "products": when(all_not_null("customer_id"), one_off_ratio),
            "timing": hour("invoice_date") + minute("invoice_date") / 60,
        }
    )


def _moments(feature: str) -> Column:
    """Aggregate the count, sum and sum of squares needed for leave-one-out statistics."""
    return array(F.count(feature), F.sum(feature), F.sum(F.pow(feature, 2))).alias(
        f"{feature}_moments"
    )


def _leave_one_out_z_score(
    feature: str, overall_mean: float, overall_variance: float
) -> Column:
    """Return the feature's z-score against the customer's other invoices, or 0 if undefined."""
    value = col(feature)
    prior = (1, overall_mean, overall_variance + overall_mean**2)
    count, total, sum_of_squares = (
        nvl(col(f"{feature}_moments")[power] - value**power, lit(0))
        + PRIOR_INVOICES * prior[power]
        for power in range(3)
    )
    mean = total / count
    variance = greatest(sum_of_squares / count - mean**2, lit(TRAITS[feature] ** 2))
    return nvl((value - mean) / sqrt(variance), lit(0.0))
