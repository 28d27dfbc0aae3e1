"""Type casts, derived columns and filters for invoice lines. None of these trigger a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, when, year
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tillroll.functions.lines import all_not_null, is_return, is_sale, revenue
from tillroll.functions.parsing import PARSERS, is_blank, parse_date
from tillroll.schema import HOME_COUNTRY, LINE_SCHEMA, RETURN_PREFIX, SOURCE_HEADERS

_TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def normalize(raw: DataFrame) -> DataFrame:
    """Rename and cast the eight source columns, keeping all rows and any other columns.

    Columns are matched case-insensitively by canonical name or source header, and may be strings or
    already typed. Unparseable values become null.
    """
    column_mapping = {
        alias.lower(): name
        for name, header in SOURCE_HEADERS.items()
        for alias in (name, header)
    }
    lines = raw.toDF(
        *[column_mapping.get(column.lower(), column) for column in raw.columns]
    )
    missing = [
        header for name, header in SOURCE_HEADERS.items() if name not in lines.columns
    ]
    if missing:
        raise ValueError(f"Missing source columns: {', '.join(missing)}")

    casts = {}
    for field in LINE_SCHEMA:
        actual_type = lines.schema[field.name].dataType
        if actual_type == field.dataType:
            continue
        if field.name in PARSERS and not isinstance(actual_type, _TIME_TYPES):
            casts[field.name] = PARSERS[field.name](col(field.name).cast("string"))
        else:
            casts[field.name] = col(field.name).cast(field.dataType)
    return lines.withColumns(casts)


def with_parsed_date(raw_lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` and add ``date_form``: iso, slash, missing or unreadable."""
    raw_date = col("_date_text")
    parsed_date = col("invoice_date")
    date_format = (
        when(is_blank(raw_date), "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(raw_date.contains("/"), "slash")
        .otherwise("iso")
    )
    return (
        raw_lines.withColumn("_date_text", col("invoice_date"))
        .withColumn("invoice_date", parse_date(raw_date))
        .withColumn("date_form", date_format)
        .drop("_date_text")
    )


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add signed, unrounded ``revenue``."""
    return lines.withColumn("revenue", revenue())


def with_period(lines: DataFrame) -> DataFrame:
    """Add ``invoice_month`` and ``invoice_year``, both null for undated lines."""
    return lines.withColumns(
        {"invoice_month": month("invoice_date"), "invoice_year": year("invoice_date")}
    )


def filter_sales(lines: DataFrame) -> DataFrame:
    """Filter to the sales lines used in revenue reports, and add revenue and period columns."""
    return with_period(with_revenue(lines.filter(is_sale())))


def returns(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Filter to lines on return invoices, regardless of sign."""
    return lines.filter(is_return(prefix))


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Drop guest lines, which have a null ``customer_id``."""
    return lines.filter(all_not_null("customer_id"))


def exclude_country(lines: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Drop lines from ``country`` (the home market by default) and lines with a null country."""
    return lines.filter(col("country") != country)
