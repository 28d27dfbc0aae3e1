"""Exact decimal arithmetic, so that results do not depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, nullif, try_divide
from pyspark.sql.types import DecimalType

PENNY = Decimal("0.01")


def round_money(amount: Column | str) -> Column:
    """Round an amount half-up to two decimal places."""
    return F.round(amount, 2)


def rounded_sum(amount: Column | str) -> Column:
    """Sum the amounts exactly and round once at the end."""
    return round_money(F.sum(amount))


def rounded_mean(total: Column, count: Column) -> Column:
    """Round a non-negative ``total / count`` half-up to two decimals; null if ``count`` is 0.

    Spark's decimal division rounds its result, so double rounding could round up a mean just below
    the midpoint. Subtracting the remainder first makes the division exact.
    """
    step = nullif(count, lit(0)) * lit(PENNY)
    adjusted_total = total + count * lit(PENNY / 2)
    return try_divide(adjusted_total - adjusted_total % step, count).cast(
        DecimalType(36, 2)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half-even to two decimals.

    The result is null if the denominator is zero.
    """
    fraction = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return (bround(fraction, 4) * 100).cast(DecimalType(23, 2))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the last step before presenting a report."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
