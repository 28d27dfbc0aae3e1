"""Stream history tables, queried by ``day`` so that a batch rereads only nearby dates.

Tables are partitioned by week, and per-batch directories are merged by tiered compaction.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, floor, unix_date

from tillroll.storage.scratch import run_with_metrics, spool
from tillroll.storage.store import Commit

WEEK_COLUMN = "week"


def with_days(rows: DataFrame) -> tuple[DataFrame, set[int]]:
    """Materialize ``rows`` and return them with their distinct epoch days.

    The set is bounded by the date range, so it is safe to collect to the driver.
    """
    materialized, [days] = run_with_metrics(spool, rows, collect_set(unix_date("day")))
    return materialized, set(days)


def append_by_week(commit: Commit, table: str, rows: DataFrame) -> None:
    """Append rows to a table, partitioned by the week of their ``day``."""
    week = floor(unix_date("day") / 7).cast("int")
    commit.append(table, rows.withColumn(WEEK_COLUMN, week), [WEEK_COLUMN], fold=True)


def read_days(commit: Commit, table: str, days: Collection[int]) -> DataFrame:
    """Read the rows for the given epoch days, listing and scanning only their week partitions."""
    return (
        commit.read(table, {day // 7 for day in days})
        .filter(is_in_days("day", days))
        .drop(WEEK_COLUMN)
    )


def expand_days(days: Collection[int], before: int = 0, after: int = 0) -> set[int]:
    """Return each day along with the ``before`` preceding and ``after`` following days."""
    return {day + offset for day in days for offset in range(-before, after + 1)}


def is_in_days(column: str, days: Collection[int]) -> Column:
    """Check whether a date is in ``days``, using range predicates so Parquet can skip pages."""
    range_starts = sorted(day for day in days if day - 1 not in days)
    range_ends = sorted(day for day in days if day + 1 not in days)
    predicates = (
        f"{column} BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
        for start, end in zip(range_starts, range_ends)
    )
    return expr(" OR ".join(predicates) or "false")
