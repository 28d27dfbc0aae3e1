"""SparkSession setup for the CLI. Library calls use the caller's session."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Cap listing parallelism: by default, a file stream runs one listing task per file in a batch.
STREAM_LISTING_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"
}

# Applied only to keys not already set by the cluster or the caller.
SQL_DEFAULTS = {
    **STREAM_LISTING_CONFIG,
    # Input files are small, and the default 4 MB open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``config`` or spark-submit."""
    spark = (
        SparkSession.builder.appName("tillroll")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    defaults = dict(SQL_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a copy of its session with the given SQL config overrides."""
    spark = df.sparkSession
    new_session = df.sparkSession.newSession()
    for key, value in {**spark.conf.getAll, **values}.items():
        # Application-wide configs cannot be set at runtime and do not need to be copied.
        if new_session.conf.get(key, None) != value:
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
