"""Materialize an expensive DataFrame as a staging table that later runs can reuse."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.storage import folders

COMPLETION_MARKER = "_SUCCESS"


class StagingResult(NamedTuple):
    """The staged DataFrame and the action taken: written, reused or rewritten."""

    rows: DataFrame
    action: str


def stage_once(df: DataFrame, staging_dir: str) -> StagingResult:
    """Write ``df`` as Parquet unless ``staging_dir`` already contains a complete table.

    A table is complete if its ``_SUCCESS`` marker exists. Spark's ``ignore`` save mode only checks
    that the directory exists, so it would reuse partial output from an interrupted run.
    """
    spark = df.sparkSession
    marker_path = f"{staging_dir}/{COMPLETION_MARKER}"
    if folders.exists(spark, marker_path):
        return StagingResult(spark.read.parquet(staging_dir), "reused")

    action = (
        "rewritten" if folders.is_non_empty_folder(spark, staging_dir) else "written"
    )
    df.write.parquet(staging_dir, mode="overwrite")
    # Some clusters disable the output committer's _SUCCESS marker.
    if not folders.exists(spark, marker_path):
        folders.publish_text(spark, marker_path, "")
    return StagingResult(spark.read.schema(df.schema).parquet(staging_dir), action)
