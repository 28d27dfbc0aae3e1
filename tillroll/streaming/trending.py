"""Top-selling stock codes per sliding window, updated incrementally from a stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    stack,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import calendar_day, all_not_null
from tillroll.operators.lines import filter_sales
from tillroll.operators.ordering import top_k_per_group
from tillroll.storage.scratch import run_with_metrics
from tillroll.storage.store import Commit
from tillroll.streaming.history import (
    append_by_week,
    expand_days,
    is_in_days,
    read_days,
    with_days,
)
from tillroll.streaming.reports import REPORT_TABLE
from tillroll.streaming.runner import start

DAILY_UNITS_TABLE = "daily_units"
# Approximate maximum number of (window, stock code) pairs that one task aggregates and ranks.
PAIRS_PER_TASK = 250_000


def track_trending_products(
    lines: DataFrame, folder: str, every: str | None = None, days: int = 7, k: int = 10
) -> StreamingQuery:
    """Maintain the top ``k`` stock codes by units sold per window of ``days`` days, sliding daily.

    Without a watermark, a windowed aggregation would keep each code in executor state ``days``
    times per day, forever. Daily units are stored instead, and each batch recomputes only the
    windows it affects.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        totals = batch_df.groupBy("day", "stock_code").agg(
            F.sum("quantity").alias("units")
        )
        (new_units, batch_days), [n_rows] = run_with_metrics(
            with_days, totals, count("*")
        )
        window_starts = expand_days(batch_days, before=days - 1)
        daily_units = new_units
        if commit.has_table(DAILY_UNITS_TABLE):
            history = read_days(
                commit, DAILY_UNITS_TABLE, expand_days(window_starts, after=days - 1)
            )
            daily_units = new_units.union(history)
            n_rows = n_rows + history.count()
        append_by_week(commit, DAILY_UNITS_TABLE, new_units)
        # Each row contributes to ``days`` windows, so size partitions by that fan-out, not bytes.
        # Skew is not a concern: a stock code has at most one row per day and batch.
        by_code = daily_units.repartition(
            n_rows * days // PAIRS_PER_TASK + 1, "stock_code"
        )
        window_totals = _sum_units_by_window(by_code, days).filter(
            is_in_days("window_start", window_starts)
        )
        top_products = top_k_per_group(
            window_totals, "window_start", "units", ["stock_code"], k
        )
        commit.upsert(
            REPORT_TABLE,
            top_products.select("window_start", "place", "stock_code", "units"),
            ["window_start"],
        )

    sales = (
        filter_sales(lines)
        .filter(all_not_null("stock_code", "invoice_date"))
        .withColumn("day", calendar_day())
    )
    return start(
        sales.select("day", "stock_code", "quantity"), folder, process_batch, every
    )


def _sum_units_by_window(daily_units: DataFrame, days: int) -> DataFrame:
    """Sum units by ``window_start`` and stock code, for the windows in which the code has a sale.

    A day's units are added to the code's running total at the first window that covers the day and
    subtracted after the last. Each total applies to all windows that start before the next delta.
    """
    units = col("units")
    increment = (date_sub("day", days - 1), units)
    decrement = (date_add("day", 1), -units)
    window_spec = Window.partitionBy("stock_code").orderBy("since")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_units.select(
            "stock_code", stack(lit(2), *increment, *decrement).alias("since", "change")
        )
        .withColumns(
            {
                "units": F.sum("change").over(cumulative_spec),
                "n_windows": datediff(lead("since").over(window_spec), "since"),
            }
        )
        .filter("units > 0 AND n_windows > 0")
        .withColumn("later", explode(sequence(lit(0), col("n_windows") - 1)))
        .select(date_add("since", "later").alias("window_start"), "stock_code", "units")
    )
