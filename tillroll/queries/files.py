"""Queries on raw input files. Those that read a folder first materialize it from a table of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillroll.concurrency import ensure_min_partitions
from tillroll.plans import prepare
from tillroll.sinks.csv import write_rejections
from tillroll.sinks.files import original_name, write_files
from tillroll.sources import csv_audit, workbooks
from tillroll.sources.csv import read_csv
from tillroll.sources.files import read_files
from tillroll.sources.tables import read_table
from tillroll.storage.scratch import new_scratch_path


def materialize_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of files to a new scratch folder and return its path."""
    folder = new_scratch_path(spark, table_name)
    write_files(read_table(spark, data_dir, table_name), folder)
    return folder


def with_original_file_names(df: DataFrame) -> DataFrame:
    """Map materialized file names back to their original names in the source table."""
    return df.withColumn("file_name", original_name(col("file_name")))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns of all CSV files as strings, resolved by each file's header."""
    scan = read_csv(spark, materialize_files(spark, data_dir, "csv_files"))
    write_rejections(scan.files, new_scratch_path(spark, "rejected_files"))
    return with_original_file_names(scan.lines)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to reveal schema drift between deliveries."""
    return with_original_file_names(
        csv_audit.infer_types(spark, materialize_files(spark, data_dir, "csv_files"))
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV files for missing columns, ragged records, empty files and duplicate deliveries."""
    folder = materialize_files(spark, data_dir, "csv_files")
    # Order duplicate files by the source table's received_at, breaking ties by file name.
    arrival_order = read_table(spark, data_dir, "csv_files").select(
        struct("received_at", "file_name").alias("received_at")
    )
    join_condition = original_name(col("file_name")) == col("received_at.file_name")
    files = (
        read_files(spark, folder)
        .drop("received_at")
        .join(arrival_order, join_condition)
    )
    audit_results = csv_audit.check_files(spark, folder, files)
    return with_original_file_names(audit_results).withColumn(
        "copy_of", original_name(col("copy_of"))
    )


def zip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the workbook from each archive and report archives that contain none."""
    archive_folder = materialize_files(spark, data_dir, "zip_archives")
    workbook_folder = new_scratch_path(spark, "workbooks")
    return with_original_file_names(
        prepare.extract_workbooks(spark, archive_folder, workbook_folder)
    )


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active sheet of each workbook as rows of string cells."""
    files = ensure_min_partitions(read_table(spark, data_dir, "workbook_files"))
    pages = workbooks.read_pages(files)
    write_rejections(
        workbooks.get_file_statuses(pages), new_scratch_path(spark, "rejected_files")
    )
    return workbooks.get_sheet_rows(pages)


def xlsx_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all workbooks into one CSV folder, and read it back."""
    folder = new_scratch_path(spark, "converted")
    prepare.convert_workbooks(read_table(spark, data_dir, "workbook_files"), folder)
    return prepare.read_converted(spark, folder)
