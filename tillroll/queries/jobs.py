"""Queries that run a job end to end in a new scratch folder and return its output."""

import functools
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.functions.lines import timestamp_ntz_literal
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.quality import load_summary
from tillroll.operators.reports import combine_single_row_reports
from tillroll.plans import export, load, prepare, refresh, star, upsert
from tillroll.queries.files import materialize_files, with_original_file_names
from tillroll.queries.sql import LINES, MONEY_TOTAL, SALES, SOURCE_OUTPUT_SELECT_LIST
from tillroll.schema import DELIVERED_LINE_SCHEMA, PERIOD_COLUMNS
from tillroll.sources.tables import read_lines, read_table
from tillroll.storage.scratch import new_scratch_path

# Lines received on or after this date make up the latest delivery.
DELIVERY_START = date(2024, 12, 1)


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 13 reports from the CSV files and return the row count of each."""
    csv_folder = materialize_files(spark, data_dir, "csv_files")
    rows_written = export.export_all(
        spark, csv_folder, new_scratch_path(spark, "reports")
    ).report_rows
    return spark.createDataFrame(
        pa.table({"report": [*rows_written], "n_rows": [*rows_written.values()]})
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archives to CSV, and read it back."""
    folder = new_scratch_path(spark, "prepared")
    prepare.prepare_dataset(
        spark, materialize_files(spark, data_dir, "zip_archives"), folder
    )
    return with_original_file_names(prepare.read_prepared(spark, folder).drop("row_no"))


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports from the archives and read back their key metrics."""
    folder = new_scratch_path(spark, "reports")
    export.archives_to_reports(
        spark, materialize_files(spark, data_dir, "zip_archives"), folder
    )
    read_report = functools.partial(export.read_report, spark, folder)
    metrics = combine_single_row_reports(
        read_report("return_rate").select("total_facturas", "facturas_con_devolucion"),
        read_report("customer_count"),
        read_report("product_volume").agg(count("*").alias("products")),
        read_report("monthly_revenue").agg(count("*").alias("months")),
        read_report("total_revenue"),
    )
    return cast_decimals_to_double(metrics)


def load_invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a typed table partitioned by month, and return monthly totals."""
    csv_folder = materialize_files(spark, data_dir, "csv_files")
    table = load.load_invoice_table(
        spark, csv_folder, new_scratch_path(spark, "invoice_table")
    )
    return cast_decimals_to_double(
        load_summary(table, *PERIOD_COLUMNS).drop("undated_lines")
    )


def invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the invoice lines table, upsert the re-sent invoices, and return the table."""
    folder = new_scratch_path(spark, "merged_lines")
    upsert.initialize_table(read_lines(spark, data_dir), folder)
    merged = upsert.upsert_resent_invoices(
        read_table(spark, data_dir, "resent_lines"), folder
    )
    return cast_decimals_to_double(merged.select(DELIVERED_LINE_SCHEMA.names))


INVOICE_UPSERT_SQL = f"""
WITH accepted AS (
    SELECT * FROM resent_lines AS sent
    WHERE invoice_no IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM (FROM resent_lines UNION ALL FROM invoice_lines) AS other
        WHERE other.invoice_no = sent.invoice_no AND other.received_at > sent.received_at)
)
SELECT {SOURCE_OUTPUT_SELECT_LIST}, received_at
FROM (FROM invoice_lines ANTI JOIN accepted USING (invoice_no) UNION ALL FROM accepted)
"""


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert and return its effect on each re-sent invoice and its revenue."""
    resent_lines = read_table(spark, data_dir, "resent_lines")
    return cast_decimals_to_double(
        upsert.preview_merge(read_lines(spark, data_dir), resent_lines)
    )


MERGE_PREVIEW_SQL = f"""
WITH newest AS (
    SELECT invoice_no, received_at, count(*) OVER (PARTITION BY invoice_no) AS versions,
        sum(if(is_sale, amount, 0)) AS amount
    FROM {LINES.replace("invoice_lines", "resent_lines")}
    WHERE invoice_no IS NOT NULL GROUP BY invoice_no, received_at
    QUALIFY received_at = max(received_at) OVER (PARTITION BY invoice_no)
)
SELECT invoice_no, versions,
    CASE WHEN count(held.received_at) = 0 THEN 'inserted'
        WHEN bool_or(held.received_at > newest.received_at) THEN 'outdated'
        ELSE 'replaced' END AS outcome,
    sum(if(held.is_sale, held.amount, 0))::DOUBLE AS revenue_before,
    if(outcome = 'outdated', revenue_before, newest.amount::DOUBLE) AS revenue_after
FROM newest LEFT JOIN {LINES} AS held USING (invoice_no)
GROUP BY invoice_no, versions, newest.amount
"""


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, delivery_start: date = DELIVERY_START
) -> DataFrame:
    """Build the monthly report from historical lines, then incrementally apply the latest delivery."""
    folder = new_scratch_path(spark, "monthly_revenue")
    lines = read_lines(spark, data_dir)
    is_historical = col("received_at") < timestamp_ntz_literal(delivery_start)
    refresh.apply_delivery(
        lines.filter(is_historical), folder, f"before-{delivery_start}"
    )
    report = refresh.apply_delivery(
        lines.filter(~is_historical), folder, f"from-{delivery_start}"
    )
    return cast_decimals_to_double(report)


MONTHLY_REVENUE_REFRESH_SQL = f"""
SELECT invoice_year, invoice_month,
    round(sum(amount) FILTER (received_at < DATE '{DELIVERY_START}'), 2)::DOUBLE AS revenue_before,
    {MONEY_TOTAL} AS total_revenue,
    count(*) FILTER (received_at >= DATE '{DELIVERY_START}') AS added_lines
FROM {SALES} GROUP BY ALL
"""


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts with product, date and customer dimensions, and read them back joined."""
    folder = new_scratch_path(spark, "star")
    star.publish(read_lines(spark, data_dir), folder)
    line_columns = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "customer_id",
    ]
    version_columns = ["customer_country", "valid_from", "valid_to"]
    return cast_decimals_to_double(
        star.read_joined(spark, folder).select(
            *line_columns, "invoice_day", *version_columns
        )
    )


STAR_SCHEMA_SQL = """
WITH days AS (
    SELECT customer_id, invoice_date::DATE AS valid_from, country AS customer_country
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY count(*) DESC, customer_country)
), changes AS (
    FROM days QUALIFY customer_country IS DISTINCT FROM
        lag(customer_country) OVER (PARTITION BY customer_id ORDER BY valid_from)
), versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT invoice_no, stock_code, description, quantity, unit_price::DOUBLE AS unit_price,
    line.customer_id, invoice_date::DATE AS invoice_day, customer_country, valid_from, valid_to
FROM invoice_lines AS line LEFT JOIN versions ON line.customer_id = versions.customer_id
    AND invoice_date >= valid_from AND invoice_date < coalesce(valid_to, DATE '9999-12-31')
"""
