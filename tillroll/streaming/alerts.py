"""Streaming alerts for purchases that are returned within 24 hours and should not be shipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import (
    calendar_day,
    all_not_null,
    is_purchase,
    is_sent_back,
)
from tillroll.operators.skew import semi_join, tiled_join
from tillroll.storage.scratch import run_with_metrics, spool
from tillroll.storage.store import Commit
from tillroll.streaming.history import append_by_week, expand_days, read_days, with_days
from tillroll.streaming.reports import REPORT_TABLE
from tillroll.streaming.runner import start

HISTORY_TABLE = "history"
ALERT_COLUMNS = ["customer_id", "stock_code", "sale_no", "return_no"]

_KEYS = ["customer_id", "stock_code", "day"]


def track_quick_returns(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each alert to the store's ``report`` table once, regardless of event arrival order.

    Without a watermark, a stream-stream join would keep every purchase in executor state forever.
    The history is stored as Parquet instead, and a batch reads only its own and adjacent days.
    """
    columns = ["customer_id", "stock_code", "invoice_no", "invoice_date"]

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_events, days = with_days(batch_df)
        purchases = new_events.filter("NOT is_sent_back")
        returns = new_events.filter("is_sent_back")
        if commit.has_table(HISTORY_TABLE):
            history = read_days(
                commit, HISTORY_TABLE, expand_days(days, before=1, after=1)
            )
            in_order = _match_purchases_to_returns(
                purchases.union(history.filter("NOT is_sent_back")), returns
            )
            out_of_order = _match_purchases_to_returns(
                purchases, history.filter("is_sent_back")
            )
            alerts = _exclude_existing_alerts(
                in_order.union(out_of_order).distinct(), commit.read(REPORT_TABLE)
            )
        else:
            alerts = _match_purchases_to_returns(purchases, returns).distinct()
        commit.append(REPORT_TABLE, alerts, fold=True)
        append_by_week(commit, HISTORY_TABLE, new_events)

    events = lines.filter(
        all_not_null(*columns) & (is_purchase() | is_sent_back())
    ).select(
        *columns, calendar_day().alias("day"), is_sent_back().alias("is_sent_back")
    )
    return start(events, folder, process_batch, every)


def _exclude_existing_alerts(
    alerts: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Drop alerts that have already been emitted.

    Invoice numbers increase over time, so a range filter lets Parquet skip most existing alerts.
    """
    alerts, [min_no, max_no] = run_with_metrics(
        spool, alerts, F.min("return_no"), F.max("return_no")
    )
    existing_in_range = existing_alerts.filter(col("return_no").between(min_no, max_no))
    return alerts.join(existing_in_range, ALERT_COLUMNS, "left_anti")


def _match_purchases_to_returns(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Join purchases to returns with the same customer and stock code in the next 24 hours.

    A matching return falls on the same or the next day, and only an invoice's first and last
    timestamps per day matter. Pre-aggregating to those avoids join fan-out from repeated lines.
    """
    returns = returns.withColumn("days_later", explode(lit([0, 1]))).withColumn(
        "day", date_sub("day", "days_later")
    )
    sale_times = (
        semi_join(purchases, returns, _KEYS)
        .groupBy(*_KEYS, col("invoice_no").alias("sale_no"))
        .agg(
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
        )
    )
    return_times = returns.groupBy(
        *_KEYS, "days_later", col("invoice_no").alias("return_no")
    ).agg(
        F.min("invoice_date").alias("first_back"),
        F.max("invoice_date").alias("last_back"),
    )
    within_24h = "if(days_later = 0, first_sold <= last_back, first_back <= last_sold + INTERVAL 24 HOURS)"
    return (
        tiled_join(spool(sale_times), spool(return_times), _KEYS)
        .filter(within_24h)
        .select(ALERT_COLUMNS)
    )
