"""Top-k, ranks and running aggregates that never sort a large group in one task.

A window function sends each group, or the whole table if unpartitioned, to a single task. This
module range-partitions rows by their sort order instead. Windows run within each balanced range,
and a small broadcast table carries the aggregates of earlier ranges into later ones.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    greatest,
    lit,
    spark_partition_id,
)

from tillroll.operators import skew
from tillroll.storage.scratch import checkpoint, run_with_metrics

SortOrder = Sequence[Column | str]

_RANGE_COLUMN = "_range"


class _RangePartitions(NamedTuple):
    stored: DataFrame
    count: int

    def one_per_task(self) -> DataFrame:
        # A window's default hash partitioning would send several ranges to the same task.
        if self.count == 1:
            return self.stored.coalesce(1)
        return self.stored.repartitionById(self.count, col(_RANGE_COLUMN))


def sort_by_measure_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``keys`` ascending with nulls first."""
    return df.orderBy(desc(measure), *keys)


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows of :func:`sort_by_measure_desc` without a full sort."""
    return sort_by_measure_desc(df, measure, keys).limit(k)


def top_k_per_group(
    df: DataFrame, group: str, measure: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the :func:`top_k` rows of each group, with their row number as ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives a full large group.
    """
    window = Window.partitionBy(group).orderBy(desc(measure), *keys)
    return df.withColumn("place", F.row_number().over(window)).filter(col("place") <= k)


def with_rank(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Add ``rank`` and ``row_number`` in the order of :func:`sort_by_measure_desc`.

    Rows with an equal measure share a rank and leave a gap after it.
    """
    order = [desc(measure), *keys]
    ranges = _partition_by_range(df, order)
    with_counts = _with_cross_range_aggregates(
        ranges.one_per_task(), ranges, [], lit(1), F.sum, "_all"
    )
    with_counts = _with_cross_range_aggregates(
        with_counts, ranges, [measure], lit(1), F.sum, "_tied"
    )
    offset = _coalesce_zero("_all_earlier")
    range_window = Window.partitionBy(_RANGE_COLUMN)
    rank = (
        offset
        - _coalesce_zero("_tied_earlier")
        + F.rank().over(range_window.orderBy(order[0]))
    )
    row_number = offset + F.row_number().over(range_window.orderBy(*order))
    return with_counts.select(
        *df.columns, rank.alias("rank"), row_number.alias("row_number")
    )


def with_group_row_number(
    df: DataFrame, group: str, order: SortOrder, largest: int
) -> DataFrame:
    """Add per-group row numbers as ``place``, using a plain window if ``largest`` is small."""
    if largest <= skew.ROWS_PER_PIECE:
        group_window = Window.partitionBy(group).orderBy(*order)
        return df.withColumn("place", F.row_number().over(group_window))
    numbered = with_running_total(df, [group], order, lit(1))
    return numbered.drop("total").withColumnRenamed("running", "place")


def with_running_total(
    df: DataFrame, group: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add ``running``, the group's inclusive cumulative sum of ``weight``, and its ``total``."""
    ranges = _partition_by_range(df, [*group, *order])
    range_window = Window.partitionBy(_RANGE_COLUMN, *group)
    running = _coalesce_zero("_sum_earlier") + F.sum(weight).over(
        _cumulative_window(range_window, order)
    )
    total = coalesce("_sum_overall", F.sum(weight).over(range_window))
    return _with_cross_range_aggregates(
        ranges.one_per_task(), ranges, group, weight, F.sum, "_sum"
    ).select(*df.columns, running.alias("running"), total.alias("total"))


def with_running_max(
    df: DataFrame, group: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Add ``running``, the group's maximum non-null value up to and including each row."""
    ranges = _partition_by_range(df, [*group, *order])
    local_max = F.max(value).over(
        _cumulative_window(Window.partitionBy(_RANGE_COLUMN, *group), order)
    )
    return _with_cross_range_aggregates(
        ranges.one_per_task(), ranges, group, value, F.max, "_max"
    ).select(*df.columns, greatest("_max_earlier", local_max).alias("running"))


def _partition_by_range(df: DataFrame, order: SortOrder) -> _RangePartitions:
    """Range-partition by ``order`` and add range IDs. Checkpointing pins the sampled boundaries."""
    partitioned = df.repartitionByRange(*order).withColumn(
        _RANGE_COLUMN, spark_partition_id()
    )
    checkpointed, [max_range_id] = run_with_metrics(
        checkpoint, partitioned, F.max(_RANGE_COLUMN)
    )
    return _RangePartitions(checkpointed, (max_range_id or 0) + 1)


def _with_cross_range_aggregates(
    df: DataFrame,
    ranges: _RangePartitions,
    group: Sequence[str],
    value: Column,
    agg_fn: Callable[[Column | str], Column],
    prefix: str,
) -> DataFrame:
    """For groups that span ranges, add aggregates over the preceding ranges and over all ranges.

    Only the first and last groups in a range can cross its boundaries, so the broadcast side has at
    most two rows per shuffle partition.
    """
    earlier_col = f"{prefix}_earlier"
    overall_col = f"{prefix}_overall"
    if ranges.count == 1:
        return df.withColumns({earlier_col: lit(None), overall_col: lit(None)})

    key_aliases = {name: f"{prefix}_key_{name}" for name in (_RANGE_COLUMN, *group)}
    group_window = Window.partitionBy(*[key_aliases[name] for name in group])
    preceding_window = group_window.orderBy(key_aliases[_RANGE_COLUMN]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_groups = (
        ranges.stored.groupBy(
            *[col(name).alias(alias) for name, alias in key_aliases.items()]
        )
        .agg(agg_fn(value).alias("_part"))
        .select(
            *key_aliases.values(),
            agg_fn("_part").over(preceding_window).alias(earlier_col),
            agg_fn("_part").over(group_window).alias(overall_col),
            F.count("*").over(group_window).alias("_ranges"),
        )
        .filter("_ranges > 1")
        .drop("_ranges")
    )
    join_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(broadcast(spanning_groups), join_conditions, "left")


def _cumulative_window(window: WindowSpec, order: SortOrder) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0))
