"""Deterministic stratified sampling of whole invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from tillroll.functions.lines import all_not_null
from tillroll.operators.ordering import with_running_total
from tillroll.operators.skew import lookup_join


def sample_invoices(lines: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly ``1 / one_in`` of each country's invoices, rounded up, with sampling weights.

    Invoices are ranked within each country by a seeded hash of their number and the first are
    selected, so row order has no effect. An invoice with several countries uses the minimum.
    """
    invoices = (
        lines.filter(all_not_null("invoice_no"))
        .groupBy("invoice_no")
        .agg(F.min("country").alias("country"), count("*").alias("n_lines"))
        .withColumn("lot", xxhash64(lit(seed), "invoice_no"))
    )
    ranked = with_running_total(invoices, ["country"], ["lot", "invoice_no"], lit(1))
    sample_size = ceil(col("total") / one_in)
    return ranked.filter(col("running") <= sample_size).select(
        "invoice_no", "country", "n_lines", (col("total") / sample_size).alias("weight")
    )


def sampled_lines(lines: DataFrame, sampled_invoices: DataFrame) -> DataFrame:
    """Return all lines of the sampled invoices, with their sampling ``weight``."""
    weights = sampled_invoices.select("invoice_no", "n_lines", "weight")
    return lookup_join(lines, weights, ["invoice_no"], "n_lines").drop("n_lines")
