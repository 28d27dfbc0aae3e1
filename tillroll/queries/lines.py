"""Row-level queries that parse, enrich or filter invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import lines, quality
from tillroll.queries.sql import LINES, SALES, SOURCE_OUTPUT_SELECT_LIST
from tillroll.schema import SOURCE_COLUMNS
from tillroll.sources.tables import read_lines, read_sales, read_table
from tillroll.storage.scratch import new_scratch_path

_TYPED_TEXT_SUBQUERY = r"""(
    WITH numbers AS (
        SELECT *,
            list_transform([quantity, unit_price, customer_id], lambda field: CASE
                WHEN regexp_full_match(trim(field, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(field, ' ') AS DECIMAL(38, 18)) END) AS number,
            trim(invoice_date, ' ') AS date_text
        FROM text_lines
    )
    SELECT *,
        try_cast(trunc(number[1]) AS INT) AS typed_quantity,
        try_cast(round(number[2], 4) AS DECIMAL(18, 4)) AS typed_price,
        if(number[3] = trunc(number[3]), try_cast(number[3] AS BIGINT), NULL) AS typed_customer,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
                THEN try_strptime(date_text, '%m/%d/%Y %H:%M') END AS typed_date
    FROM numbers
)"""


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the source columns of the text lines to their types; unparseable values become null."""
    typed = lines.normalize(read_table(spark, data_dir, "text_lines"))
    return cast_decimals_to_double(
        typed.select("file_name", "line_no", *SOURCE_COLUMNS)
    )


TYPED_LINES_SQL = f"""
SELECT file_name, line_no, invoice_no, stock_code, description, typed_quantity AS quantity,
    typed_date AS invoice_date, typed_price::DOUBLE AS unit_price, typed_customer AS customer_id,
    country
FROM {_TYPED_TEXT_SUBQUERY}
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed invoice date and detected date format of each text line."""
    parsed = lines.with_parsed_date(read_table(spark, data_dir, "text_lines"))
    return parsed.select("file_name", "line_no", "date_form", "invoice_date")


PARSE_DATES_SQL = f"""
SELECT file_name, line_no,
    CASE WHEN coalesce(date_text, '') = '' THEN 'missing' WHEN typed_date IS NULL THEN 'unreadable'
        WHEN date_text[5] = '-' THEN 'iso' ELSE 'slash' END AS date_form,
    typed_date AS invoice_date
FROM {_TYPED_TEXT_SUBQUERY}
"""


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail to parse and write their lines to a quarantine folder."""
    text_lines = read_table(spark, data_dir, "text_lines")
    return quality.quarantine(text_lines, new_scratch_path(spark, "quarantine"))


LINE_QUARANTINE_SQL = f"""
SELECT file_name, line_no, column_name, raw_value
FROM (
    SELECT file_name, line_no,
        unnest(['quantity', 'unit_price', 'customer_id', 'invoice_date']) AS column_name,
        unnest([quantity, unit_price, customer_id, invoice_date]) AS raw_value,
        unnest([typed_quantity IS NULL, typed_price IS NULL, typed_customer IS NULL,
            typed_date IS NULL]) AS is_lost
    FROM {_TYPED_TEXT_SUBQUERY}
)
WHERE is_lost AND trim(raw_value, ' ') <> ''
"""


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its signed, unrounded revenue."""
    return _select_revenue_output(lines.with_revenue(read_lines(spark, data_dir)))


LINE_REVENUE_SQL = (
    f"SELECT {SOURCE_OUTPUT_SELECT_LIST}, amount::DOUBLE AS revenue FROM {LINES}"
)


def line_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its calendar month and year."""
    return cast_decimals_to_double(
        lines.with_period(read_lines(spark, data_dir).select(*SOURCE_COLUMNS))
    )


LINE_PERIOD_SQL = (
    f"SELECT {SOURCE_OUTPUT_SELECT_LIST}, invoice_month, invoice_year FROM {LINES}"
)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a positive quantity and price, including revenue and period columns."""
    return cast_decimals_to_double(read_sales(spark, data_dir).drop("received_at"))


SALES_LINES_SQL = f"""
SELECT {SOURCE_OUTPUT_SELECT_LIST}, amount::DOUBLE AS revenue, invoice_month, invoice_year FROM {SALES}
"""


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lines that belong to return invoices."""
    return _select_revenue_output(
        lines.with_revenue(lines.returns(read_lines(spark, data_dir)))
    )


RETURN_LINES_SQL = f"{LINE_REVENUE_SQL} WHERE is_return"


def known_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a non-null customer ID."""
    return _select_revenue_output(
        lines.filter_known_customers(read_sales(spark, data_dir))
    )


KNOWN_CUSTOMER_SALES_SQL = (
    f"{LINE_REVENUE_SQL} WHERE is_sale AND customer_id IS NOT NULL"
)


def foreign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales made outside the home country."""
    return _select_revenue_output(lines.exclude_country(read_sales(spark, data_dir)))


FOREIGN_SALES_SQL = f"{LINE_REVENUE_SQL} WHERE is_sale AND country <> 'United Kingdom'"


def _select_revenue_output(df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(df.select(*SOURCE_COLUMNS, "revenue"))
