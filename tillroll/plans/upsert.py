"""Upsert of re-sent invoices into the invoice lines table, replacing each invoice in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, when

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.lines import all_not_null, is_sale, revenue
from tillroll.operators.skew import lookup_join
from tillroll.plans.load import LINES, as_stored
from tillroll.schema import PERIOD_COLUMNS
from tillroll.session import settings
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.store import Store

QUARANTINE_TABLE = "set_aside"

_IS_ACCEPTED = "held_since IS NULL OR held_since <= received_at"
# A task can write this many month partitions concurrently before falling back to sorting its rows.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def initialize_table(lines: DataFrame, table_folder: str) -> None:
    """Create the table from ``lines`` if it does not already exist.

    The initial load avoids a shuffle: each task writes one file per month in its input partition.
    """
    store = Store(lines.sparkSession, table_folder)
    if not store.has_table(LINES):
        with settings(store.spark, _CONCURRENT_WRITER_CONFIG), store.commit(
            "start"
        ) as commit:
            commit.replace(LINES, as_stored(lines), PERIOD_COLUMNS, regroup=False)


def upsert_resent_invoices(resent_lines: DataFrame, table_folder: str) -> DataFrame:
    """Upsert the latest version of each re-sent invoice and return the full table.

    Only accepted versions are written, in a single commit, so the upsert is atomic. It is also
    idempotent. Rows without an invoice number are quarantined.
    """
    store = Store(resent_lines.sparkSession, table_folder)
    with scratch_scope(store.spark), store.commit("merge") as commit:
        accepted_lines = accepted_versions(commit.read(LINES), as_stored(resent_lines))
        commit.upsert(LINES, accepted_lines, ["invoice_no"], PERIOD_COLUMNS)
        commit.upsert(
            QUARANTINE_TABLE,
            resent_lines.filter(~all_not_null("invoice_no")),
            resent_lines.columns,
        )
    return store.read(LINES)


def accepted_versions(stored_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Return the latest re-sent version of each invoice, unless it has a stored line received later."""
    resent_lines = resent_lines.filter(all_not_null("invoice_no"))
    latest_versions = resent_lines.groupBy("invoice_no").agg(
        F.max("received_at").alias("received_at"), count("*").alias("n_lines")
    )
    stored_versions = stored_lines.groupBy("invoice_no").agg(
        F.max("received_at").alias("held_since")
    )
    accepted_invoices = latest_versions.join(
        stored_versions, "invoice_no", "left"
    ).filter(_IS_ACCEPTED)
    return lookup_join(
        resent_lines, accepted_invoices, ["invoice_no", "received_at"], "n_lines"
    ).select(stored_lines.columns)


def preview_merge(stored_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Preview the effect of :func:`upsert_resent_invoices` on each re-sent invoice and its gross revenue.

    ``outcome`` is ``inserted``, ``replaced``, or ``outdated`` if the stored version is newer.
    """
    gross_revenue = sum_or_zero(when(is_sale(), revenue()))
    latest_versions = (
        resent_lines.filter(all_not_null("invoice_no"))
        .groupBy("invoice_no", "received_at")
        .agg(gross_revenue.alias("amount"))
        .groupBy("invoice_no")
        .agg(
            count("*").alias("versions"),
            F.max("received_at").alias("received_at"),
            max_by("amount", "received_at").alias("amount"),
        )
    )
    stored_versions = stored_lines.groupBy("invoice_no").agg(
        F.max("received_at").alias("held_since"), gross_revenue.alias("held_amount")
    )
    return latest_versions.join(stored_versions, "invoice_no", "left").selectExpr(
        "invoice_no",
        "versions",
        f"if({_IS_ACCEPTED}, if(held_since IS NULL, 'inserted', 'replaced'), 'outdated') outcome",
        "nvl(held_amount, 0) AS revenue_before",
        f"if({_IS_ACCEPTED}, amount, held_amount) AS revenue_after",
    )


def read_quarantined_rows(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the re-sent rows that were quarantined for a missing invoice number."""
    return Store(spark, table_folder).read(QUARANTINE_TABLE)
