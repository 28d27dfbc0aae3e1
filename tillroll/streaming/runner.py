"""Exactly-once delivery of micro-batches to a :class:`~tillroll.storage.store.Store`."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.schema import DELIVERED_LINE_SCHEMA
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.store import Commit, Store

# A backlog is committed in batches of about this size, so progress survives a restart.
MAX_BATCH_BYTES = 256 << 30


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits batches by file count if given, otherwise by size."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_invoice_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed invoice lines from a Parquet landing directory or a single Parquet file."""
    # The file source accepts a single file only as a glob, so turn the last path segment into one.
    glob_pattern = re.sub(r"([^/]+)/*\Z", r"{\1}", path)
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(DELIVERED_LINE_SCHEMA)
        .parquet(glob_pattern)
    )


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of new or updated rows, in one commit per batch.

    The checkpoint is also stored in ``folder``, so restarting the query resumes it. ``every`` is a
    trigger interval such as ``"5 minutes"``; if omitted, the query processes the available data
    and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        label = f"batch-{batch_id}"
        if store.has_commit(label):
            # A replayed batch writes nothing, but must still run to advance Spark's state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(batch_df.sparkSession), store.commit(label) as commit:
            process_batch(batch_df, commit)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
