"""Streaming ingestion of CSV files into the typed invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.headers import NO_HEADER
from tillroll.plans.ledger import FILES
from tillroll.plans.load import append_lines, create_invoice_table
from tillroll.sinks.csv import log_rejections
from tillroll.sources.csv import read_text, scan_text
from tillroll.sources.files import read_files
from tillroll.storage.scratch import spool
from tillroll.storage.store import Commit
from tillroll.streaming.runner import create_file_stream_reader, start


def ingest_csv(
    spark: SparkSession,
    landing_folder: str,
    table_folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new file's typed lines to the table exactly once, even across restarts.

    Read the table with :func:`tillroll.plans.load.read_invoice_table`. The store's ``files`` table
    records every file, including the missing columns of rejected files. Batch loads share this
    ledger, so neither mode reloads a file that the other has ingested.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        # Zero-byte files produce no rows, so they can only be detected from the file listing.
        empty_files = read_files(spark, landing_folder).filter("size = 0")
        loaded_files = None
        if commit.has_table(FILES):
            seen_files = commit.read(FILES)
            empty_files = empty_files.join(seen_files, "file_name", "left_anti")
            loaded_files = seen_files.filter("problem IS NULL")
        scan = scan_text(
            batch_df, landing_folder, keep=["received_at"], skip=loaded_files
        )
        append_lines(commit, scan.lines)
        file_statuses = scan.files.union(
            empty_files.select("file_name", lit(NO_HEADER), lit(0))
        )
        null_metadata = "timestamp(NULL) AS received_at", "bigint(NULL) AS size"
        file_statuses = spool(
            file_statuses.selectExpr("*", *null_metadata).hint("rebalance")
        )
        commit.upsert(FILES, file_statuses, ["file_name"])
        log_rejections(file_statuses)

    create_invoice_table(spark, table_folder)
    text_stream = read_text(
        create_file_stream_reader(spark, files_per_batch), landing_folder
    )
    return start(text_stream, table_folder, process_batch, every)
