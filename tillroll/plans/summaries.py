"""Jobs that persist compact sketches and samples of the invoice lines for later queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import filter_sales
from tillroll.operators.sampling import sample_invoices, sampled_lines
from tillroll.operators.sketches import (
    active_customers,
    daily_customer_sketches,
    merge_days,
)
from tillroll.storage.scratch import checkpoint
from tillroll.storage.store import Store

DAILY_SKETCHES_TABLE = "days"


def update_activity(lines: DataFrame, folder: str) -> None:
    """Merge the customers in ``lines`` into the stored daily sketches.

    Late-arriving lines update their invoice day, and replayed lines do not double-count customers.
    """
    daily_sketches = daily_customer_sketches(filter_sales(lines))
    with Store(lines.sparkSession, folder).commit("activity") as commit:
        if commit.has_table(DAILY_SKETCHES_TABLE):
            daily_sketches = merge_days(
                daily_sketches.unionByName(commit.read(DAILY_SKETCHES_TABLE))
            )
        commit.replace(DAILY_SKETCHES_TABLE, daily_sketches)


def read_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling active customer counts using only the stored sketches."""
    return active_customers(Store(spark, folder).read(DAILY_SKETCHES_TABLE))


def write_sample(
    lines: DataFrame, folder: str, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample invoices, write their weighted lines as Parquet, and return the sampled invoices."""
    sampled_invoices = checkpoint(sample_invoices(lines, downsample_factor, seed))
    sampled_lines(lines, sampled_invoices).write.parquet(folder, mode="overwrite")
    return sampled_invoices
