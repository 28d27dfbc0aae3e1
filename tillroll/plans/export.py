"""Analytics job that exports the 13 standard reports from invoice lines, one CSV folder each."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.operators import reports
from tillroll.operators.lines import normalize, filter_sales
from tillroll.plans.load import is_invoice_table, read_invoice_table
from tillroll.plans.prepare import (
    REJECTIONS,
    is_prepared,
    prepare_dataset,
    read_prepared,
)
from tillroll.schema import (
    HOME_COUNTRY,
    PERIOD_COLUMNS,
    PRODUCT_COLUMNS,
    SOURCE_COLUMNS,
)
from tillroll.sinks.csv import write_csv, write_rejections
from tillroll.sources.csv import read_csv, read_export
from tillroll.storage.scratch import checkpoint, scratch_scope, spool

log = logging.getLogger(__name__)

_MONEY_TYPE = "decimal(38,2)"
_PROFILE_FIELDS = f"gasto_total {_MONEY_TYPE}, num_transacciones bigint, ticket_promedio_cliente {_MONEY_TYPE}"

# The output schema of each report. Downstream consumers may rely on these.
REPORT_SCHEMAS = {
    "invoice_list": "invoice_no string",
    "invoice_count": "total_facturas bigint",
    "customer_count": "clientes_unicos bigint",
    "total_revenue": f"ingreso_total {_MONEY_TYPE}",
    "product_volume": "stock_code string, description string, total_cantidad bigint",
    "customer_spend": f"customer_id bigint, total_compras {_MONEY_TYPE}",
    "top_countries": f"country string, total_revenue {_MONEY_TYPE}",
    "ticket_stats": f"ticket_promedio {_MONEY_TYPE}, ticket_minimo {_MONEY_TYPE}, ticket_maximo {_MONEY_TYPE}",
    "basket_stats": "min_productos bigint, max_productos bigint, avg_productos decimal(21,2)",
    "monthly_revenue": f"invoice_year int, invoice_month int, total_revenue {_MONEY_TYPE}",
    "return_rate": (
        "total_facturas bigint, facturas_con_devolucion bigint, porcentaje_devolucion decimal(5,2)"
    ),
    "sales_enriched": (
        "customer_id bigint, invoice_no string, stock_code string, description string, "
        f"quantity int, unit_price decimal(18,4), revenue decimal(29,4), {_PROFILE_FIELDS}"
    ),
    "customer_ranking": f"customer_id bigint, {_PROFILE_FIELDS}, rank bigint, row_number bigint",
}
# These scale with the number of invoices, products, customers or lines, so they are written in parallel.
UNBOUNDED_REPORTS = frozenset(
    {
        "invoice_list",
        "product_volume",
        "customer_spend",
        "sales_enriched",
        "customer_ranking",
    }
)


@dataclass(frozen=True)
class Export:
    """Export result: rows written per report, input row counts and headline metrics."""

    report_rows: dict[str, int]
    row_counts: dict[str, int]
    headline: dict[str, object]


def export_all(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    home_country: str = HOME_COUNTRY,
    single_files: bool = False,
) -> Export:
    """Export all reports from a folder of raw CSV files, a prepared dataset or an invoice table."""
    with scratch_scope(spark):
        lines = _load_typed_lines(spark, input_folder, f"{output_folder}/{REJECTIONS}")
        return export_reports(lines, output_folder, home_country, single_files)


def _load_typed_lines(
    spark: SparkSession, folder: str, rejections_folder: str
) -> DataFrame:
    if is_invoice_table(spark, folder):
        return read_invoice_table(spark, folder).select(*SOURCE_COLUMNS)

    def parse(text_lines: DataFrame) -> DataFrame:
        # Materialize so the text is parsed once and later scans read only the columns they need.
        return spool(normalize(text_lines).select(*SOURCE_COLUMNS))

    if is_prepared(spark, folder):
        return parse(read_prepared(spark, folder))
    scan = read_csv(spark, folder)
    jobs = [
        partial(parse, scan.lines),
        partial(write_rejections, scan.files, rejections_folder),
    ]
    return run_concurrently(spark, jobs)[0]


def archives_to_reports(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    csv_folder: str | None = None,
) -> Export:
    """Run preparation and analytics as one job. A restart reuses the completed conversion."""
    csv_folder = csv_folder or f"{output_folder}/_prepared"
    prepare_dataset(spark, archive_folder, csv_folder)
    return export_all(spark, csv_folder, output_folder)


def export_reports(
    lines: DataFrame,
    output_folder: str,
    home_country: str = HOME_COUNTRY,
    single_files: bool = False,
) -> Export:
    """Build each report from typed lines and overwrite the subfolder named after it.

    Reports of bounded size are written as a single file. ``single_files`` forces this for all
    reports and is only suitable for small inputs.
    """
    spark = lines.sparkSession
    sales = filter_sales(lines)
    # Aggregate once per grouping key and reuse the result for every report on that key.
    summaries = [
        reports.invoice_summary(lines),
        reports.customer_summary(sales).drop("last_sale"),
        sales.groupBy(*PRODUCT_COLUMNS).agg(F.sum("quantity").alias("quantity")),
        sales.groupBy("country", *PERIOD_COLUMNS).agg(
            F.sum("revenue").alias("revenue")
        ),
    ]
    invoices, customers, products, country_revenue, row_counts = run_concurrently(
        spark,
        [
            *(partial(checkpoint, df) for df in summaries),
            reports.row_counts(lines).first,
        ],
    )
    spend = customers.select("customer_id", col("gasto_total").alias("revenue"))
    builders = {
        "sales_enriched": lambda: reports.enrich_sales(sales, customers),
        "customer_ranking": lambda: reports.rank_customers(customers),
        "invoice_list": lambda: invoices.select("invoice_no").orderBy("invoice_no"),
        "product_volume": lambda: reports.product_volume(products),
        "customer_spend": lambda: reports.customer_spend(spend),
        "invoice_count": lambda: reports.count_returns(invoices).select(
            "total_facturas"
        ),
        "customer_count": lambda: reports.customer_count(customers),
        "total_revenue": lambda: reports.total_revenue(country_revenue),
        "top_countries": lambda: reports.top_countries(country_revenue, home_country),
        "ticket_stats": lambda: reports.ticket_stats(invoices),
        "basket_stats": lambda: reports.basket_stats(invoices),
        "monthly_revenue": lambda: reports.monthly_revenue(country_revenue),
        "return_rate": lambda: reports.count_returns(invoices),
    }

    def write_report(name: str) -> int:
        single_file = single_files or name not in UNBOUNDED_REPORTS
        return write_csv(builders[name](), f"{output_folder}/{name}", single_file)

    def collect_headline_metrics() -> Row:
        return reports.headline(
            invoices, customers, builders["product_volume"](), country_revenue
        ).first()

    *rows_written, headline = run_concurrently(
        spark,
        [*(partial(write_report, name) for name in builders), collect_headline_metrics],
    )
    export = Export(
        dict(zip(builders, rows_written)), row_counts.asDict(), headline.asDict()
    )
    log.info("Lines read: %s", _format_metrics(export.row_counts))
    log.info(
        "Rows written to %s: %s", output_folder, _format_metrics(export.report_rows)
    )
    log.info("Headline figures: %s", _format_metrics(export.headline))
    return export


def read_report(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """Read an exported report using its declared schema."""
    schema = StructType.fromDDL(REPORT_SCHEMAS[name])
    return read_export(spark, f"{output_folder}/{name}", schema)


def _format_metrics(metrics: dict) -> str:
    return ", ".join(f"{name}={value}" for name, value in metrics.items())
