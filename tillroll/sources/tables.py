"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``.

``invoice_lines`` and ``resent_lines``
    Typed lines with their arrival timestamp, ``received_at``.
``text_lines``
    CSV records split into string fields, keyed by ``file_name`` and ``line_no``.
``csv_files``, ``workbook_files`` and ``zip_archives``
    One landed file per row: ``file_name``, ``received_at`` and ``content``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import filter_sales
from tillroll.schema import DELIVERED_LINE_SCHEMA, SOURCE_COLUMNS

_TEXT_FIELDS = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
_LANDED_FILE_FIELDS = "file_name string, received_at timestamp_ntz"
SCHEMAS = {
    "invoice_lines": DELIVERED_LINE_SCHEMA,
    "resent_lines": DELIVERED_LINE_SCHEMA,
    "text_lines": f"file_name string, line_no bigint, {_TEXT_FIELDS}",
    "csv_files": f"{_LANDED_FILE_FIELDS}, content string",
    "workbook_files": f"{_LANDED_FILE_FIELDS}, content binary",
    "zip_archives": f"{_LANDED_FILE_FIELDS}, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines that are sales, with revenue and period added."""
    return filter_sales(read_lines(spark, data_dir))
