"""Standard reports, updated incrementally from a stream of invoice lines.

Exact running totals are kept in Spark's state store, and each batch writes only changed rows.
There is no watermark, because lines can arrive months late and must still update their period.
Each job writes its result to the store's ``report`` table.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import rounded_sum
from tillroll.operators.lines import filter_sales
from tillroll.operators.reports import count_returns, customer_summary
from tillroll.schema import PERIOD_COLUMNS
from tillroll.session import with_settings
from tillroll.storage.store import Store
from tillroll.streaming.runner import start

REPORT_TABLE = "report"


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stream's report as of its last committed batch."""
    return Store(spark, folder).read(REPORT_TABLE)


def track_monthly_revenue(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the sales row count and total revenue for each month."""
    monthly_totals = (
        filter_sales(lines)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("sales_rows"),
            rounded_sum("revenue").alias("total_revenue"),
        )
    )
    # Each shuffle partition has its own state store files, which is wasteful for a few dozen rows.
    monthly_totals = with_settings(
        monthly_totals, {"spark.sql.shuffle.partitions": "2"}
    )
    return _start_report_upsert(monthly_totals, PERIOD_COLUMNS, folder, every)


def track_customer_profiles(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's profile and last sale timestamp."""
    profiles = customer_summary(filter_sales(lines)).drop("sales_rows")
    return _start_report_upsert(profiles, ["customer_id"], folder, every)


def track_return_rates(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each country's share of return invoices, deduplicating invoices across batches."""
    keys = lines.select("country", "invoice_no")
    invoices = keys.mapInArrow(
        _deduplicate_within_partition, keys.schema
    ).dropDuplicates()
    return _start_report_upsert(
        count_returns(invoices, "country"), ["country"], folder, every
    )


def _start_report_upsert(
    report: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamingQuery:
    return start(
        report, folder, lambda df, commit: commit.upsert(REPORT_TABLE, df, keys), every
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch of a partition before the shuffle.

    On a stream, ``dropDuplicates`` shuffles every row, so a very large invoice would cause skew by
    sending all of its lines to one task.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
