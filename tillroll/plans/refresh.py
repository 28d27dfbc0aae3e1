"""Incremental refresh of the monthly revenue report, one delivery at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillroll.functions.money import round_money
from tillroll.operators.lines import filter_sales
from tillroll.schema import PERIOD_COLUMNS
from tillroll.storage.store import Store

MONTHS_TABLE = "months"


def apply_delivery(lines: DataFrame, report_folder: str, delivery_id: str) -> DataFrame:
    """Merge a delivery into the stored report, creating it if needed, and return the report.

    Sums are stored unrounded, so late-arriving lines are added to their invoice month without
    rescanning history or rounding twice. Reapplying a ``delivery_id`` is a no-op.
    ``revenue_before`` and ``added_lines`` refer to the most recently applied delivery.
    """
    store = Store(lines.sparkSession, report_folder)
    if not store.has_commit(delivery_id):
        amounts = filter_sales(lines).select(
            *PERIOD_COLUMNS, "revenue", lit(True).alias("is_new")
        )
        with store.commit(delivery_id) as commit:
            if commit.has_table(MONTHS_TABLE):
                stored_totals = commit.read(MONTHS_TABLE).select(
                    *PERIOD_COLUMNS, "revenue", lit(False).alias("is_new")
                )
                amounts = amounts.unionByName(stored_totals)
            monthly_totals = amounts.groupBy(*PERIOD_COLUMNS).agg(
                F.sum("revenue").alias("revenue"),
                F.sum(when(~col("is_new"), col("revenue"))).alias("revenue_before"),
                count_if("is_new").alias("added_lines"),
            )
            commit.replace(MONTHS_TABLE, monthly_totals)
    return store.read(MONTHS_TABLE).select(
        *PERIOD_COLUMNS,
        round_money("revenue_before").alias("revenue_before"),
        round_money("revenue").alias("total_revenue"),
        "added_lines",
    )
