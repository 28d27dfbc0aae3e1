"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode from pre-aggregated counts, breaking ties by smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )
