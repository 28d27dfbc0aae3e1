"""Star schema for reporting tools: invoice line facts with product, date and customer dimensions.

Surrogate keys are derived from natural keys, so they are stable across runs and the fact table can
compute its product, date and first customer version keys without a join. Key 0 is the unknown
member of the date and customer dimensions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    month,
    sequence,
    when,
    xxhash64,
    year,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.aggregates import most_frequent
from tillroll.functions.lines import calendar_day, all_not_null, revenue
from tillroll.operators.skew import sparse_lookup_join
from tillroll.schema import PRODUCT_COLUMNS
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.store import Commit, Store

FACT_TABLE = "facts"
DIMENSION_KEYS = {
    "products": "product_key",
    "dates": "date_key",
    "customers": "customer_key",
}
UNKNOWN_KEY = 0


def publish(lines: DataFrame, folder: str) -> None:
    """Atomically replace all four tables, provided every fact matches exactly one row per dimension."""
    spark = lines.sparkSession
    lines = lines.withColumn("invoice_day", calendar_day())
    dimensions = {
        "products": lines.select(*PRODUCT_COLUMNS)
        .distinct()
        .select(_product_key(), *PRODUCT_COLUMNS),
        "dates": _with_unknown_member(_build_date_dimension(lines), "date_key"),
        "customers": _with_unknown_member(
            build_customer_versions(lines), "customer_key"
        ),
    }
    with scratch_scope(spark), Store(spark, folder).commit("publish") as commit:
        run_concurrently(
            spark, [partial(commit.replace, *table) for table in dimensions.items()]
        )
        commit.replace(FACT_TABLE, _build_fact_table(lines, commit.read("customers")))
        run_concurrently(
            spark,
            [
                partial(_validate_referential_integrity, commit, *name_and_key)
                for name_and_key in DIMENSION_KEYS.items()
            ],
        )


def read_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table joined to its dimensions. Adaptive query execution handles skewed keys.

    The customer and product dimensions grow with the fact table. Shuffle hash joins avoid sorting
    the facts, and product descriptions are added after the last shuffle.
    """
    store = Store(spark, folder)
    facts = store.read(FACT_TABLE)
    products, dates, customers = (
        store.read(name).drop("customer_id") for name in DIMENSION_KEYS
    )
    columns = (
        name for table in (facts, products, dates, customers) for name in table.columns
    )
    return (
        facts.join(customers.hint("shuffle_hash"), "customer_key")
        .join(products.hint("shuffle_hash"), "product_key")
        .join(dates, "date_key")
        .select(*dict.fromkeys([*reversed(DIMENSION_KEYS.values()), *columns]))
    )


def build_customer_versions(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking each customer's most frequent country per day.

    ``valid_to`` is the next version's ``valid_from``. Window partitions are bounded because each
    customer has at most one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        lines.filter(all_not_null("customer_id", "invoice_date", "country"))
        .groupBy("customer_id", calendar_day().alias("valid_from"), "country")
        .agg(count("*").alias("n_lines"))
        .groupBy("customer_id", "valid_from")
        .agg(most_frequent("country", "n_lines").alias("customer_country"))
        .withColumn("before", lag("customer_country").over(customer_window))
        .filter("NOT customer_country <=> before")
        .select(
            when(isnull("before"), _first_version_key())
            .otherwise(xxhash64("customer_id", "valid_from"))
            .alias("customer_key"),
            "customer_id",
            "customer_country",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )


def _build_fact_table(lines: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Build the fact table with its measures and dimension keys.

    Only lines outside their customer's first version need a key lookup, by customer and day.
    """
    join_keys = ["customer_id", "invoice_day"]
    forward_fill_window = Window.partitionBy("customer_id").orderBy("invoice_day")
    customer_key_lookup = (
        lines.filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .count()
        .join(
            customer_versions.withColumnRenamed("valid_from", "invoice_day"),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "count",
            last("customer_key", True).over(forward_fill_window).alias("customer_key"),
        )
        .fillna(UNKNOWN_KEY, "customer_key")
        .filter(col("customer_key") != _first_version_key())
    )
    measures = ["invoice_no", "quantity", "unit_price"]
    default_customer_key = when(
        all_not_null(*join_keys), _first_version_key()
    ).otherwise(UNKNOWN_KEY)
    facts = lines.select(_product_key(), *join_keys, *measures)
    return sparse_lookup_join(facts, customer_key_lookup, join_keys, "count").select(
        "customer_id",
        "product_key",
        *measures,
        revenue().alias("revenue"),
        coalesce("customer_key", default_customer_key).alias("customer_key"),
        coalesce(_date_key(), lit(UNKNOWN_KEY)).alias("date_key"),
    )


def _build_date_dimension(lines: DataFrame) -> DataFrame:
    date_range = lines.agg(
        sequence(F.min("invoice_day"), F.max("invoice_day")).alias("days")
    )
    return date_range.select(explode("days").alias("invoice_day")).select(
        _date_key(),
        "invoice_day",
        year("invoice_day").alias("invoice_year"),
        month("invoice_day").alias("invoice_month"),
    )


def _with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    unknown_member = dimension.sparkSession.range(0, 1, 1, 1).select(
        lit(UNKNOWN_KEY).alias(key)
    )
    return dimension.unionByName(unknown_member, allowMissingColumns=True)


def _product_key() -> Column:
    # xxhash64 skips nulls, so include null indicators to distinguish which column is null.
    return xxhash64(*PRODUCT_COLUMNS, *map(isnull, PRODUCT_COLUMNS)).alias(
        "product_key"
    )


def _first_version_key() -> Column:
    return xxhash64("customer_id")


def _date_key() -> Column:
    day = col("invoice_day")
    return (year(day) * 10000 + month(day) * 100 + F.day(day)).alias("date_key")


def _validate_referential_integrity(commit: Commit, name: str, key: str) -> None:
    unique_keys = commit.read(name).groupBy(key).count().filter("count = 1")
    if (
        not commit.read(FACT_TABLE)
        .select(key)
        .distinct()
        .join(unique_keys, key, "left_anti")
        .isEmpty()
    ):
        raise ValueError(f"Some facts do not find exactly one row among the {name}")
