"""Parallelism helpers that keep all cores busy for short jobs or inputs with few partitions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order.

    The jobs inherit the caller's Spark job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run at once (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops adaptive query execution from coalescing
    partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer, to parallelize expensive work."""
    n_cores = core_count(df)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
