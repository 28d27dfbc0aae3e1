"""Predicates and derived columns for invoice lines.

Sales are identified by the signs of quantity and price, and returns by the invoice number, so a
line can be both or neither. A predicate on a null value evaluates to null, which filters reject.
"""

import string
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    format_string,
    lit,
    nullif,
    translate,
    trim,
    trunc,
    when,
)

from tillroll.schema import RETURN_PREFIX


def revenue() -> Column:
    """Return quantity times unit price as a signed, exact, unrounded amount."""
    return expr("quantity * unit_price")


def is_sale() -> Column:
    """True if quantity and price are both positive, regardless of the invoice number."""
    return expr("quantity > 0 AND unit_price > 0")


def is_return(prefix: str = RETURN_PREFIX) -> Column:
    """True if the invoice number starts with the return prefix (case-sensitive)."""
    return col("invoice_no").startswith(prefix)


def is_purchase() -> Column:
    """True for a sale that has a non-null invoice number and is not a return."""
    return is_sale() & ~is_return()


def is_sent_back() -> Column:
    """True for a return invoice line with a negative quantity, regardless of price."""
    return is_return() & expr("quantity < 0")


def all_not_null(*columns: str) -> Column:
    """True if all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(column), lit(""))


def product_code() -> Column:
    """Normalize the stock code by trimming spaces and uppercasing ASCII letters."""
    code = trim_to_null("stock_code")
    # translate() is slow, so apply it only to the few codes that contain lowercase letters.
    uppercased = translate(code, string.ascii_lowercase, string.ascii_uppercase)
    return when(col("stock_code").rlike("[a-z]"), uppercased).otherwise(code)


def calendar_day(column: str = "invoice_date") -> Column:
    """Return the wall-clock date of a timestamp."""
    return col(column).cast("date")


def month_start() -> Column:
    """Return the first day of the invoice month."""
    return trunc(calendar_day(), "month")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp unaffected by the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width wall-clock time bucket containing ``timestamp``."""
    return call_function(
        "div", timestamp - timestamp_ntz_literal(date.min), lit(interval)
    )


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``, or return null if the year is null."""
    return when(year.isNotNull(), format_string("%04d-%02d", year, month))
