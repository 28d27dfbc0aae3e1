"""Materialize intermediate results so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.session import settings
from tillroll.storage import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Result = TypeVar("Result")

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Results must not depend on them."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folders.delete_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "spool")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def spool_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` like :func:`spool`, and delete its intermediate files.

    Spark removes shuffle files as each step finishes, and scratch folders are deleted at the end.
    """
    folder = new_scratch_path(spark, "spool")
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows = build_df()
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can free unused shuffle files before the next large step.

    Spark frees them only when the driver JVM collects garbage, by default every 30 minutes.
    """
    spark._jvm.System.gc()


def run_with_metrics(
    action: Callable[[DataFrame], Result], rows: DataFrame, *aggregates: Column
) -> tuple[Result, list]:
    """Run an action, such as :func:`spool`, on ``rows`` and compute ``aggregates`` in the same pass.

    The action must read each row exactly once. A global sort, for example, reads rows twice because
    it samples them first.
    """
    metric_names = [f"measure_{index}" for index in range(len(aggregates))]
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(c.alias(n) for c, n in zip(aggregates, metric_names))
        )
    )
    metrics = observation.get
    return result, [metrics[name] for name in metric_names]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
