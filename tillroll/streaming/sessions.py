"""Incremental sessionization of customer purchases from a stream of invoice lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import calendar_day
from tillroll.operators.lines import filter_sales
from tillroll.operators.sessions import SESSION_GAP, sessions, visits
from tillroll.operators.skew import semi_join
from tillroll.storage.scratch import spool
from tillroll.storage.store import Commit
from tillroll.streaming.history import (
    append_by_week,
    expand_days,
    is_in_days,
    read_days,
    with_days,
)
from tillroll.streaming.reports import REPORT_TABLE
from tillroll.streaming.runner import start

VISITS_TABLE = "visits"


def track_sessions(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each customer's sessions, including open ones, in the store's ``report`` table.

    An arbitrarily late line can merge two sessions, which rules out Spark's session windows: they
    either need a watermark or rewrite all sessions in every batch. Instead, each batch stores its
    visits, rereads its customers' visits on nearby days, and upserts the sessions that changed.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_visits, days = with_days(
            visits(batch_df, gap).withColumn("day", calendar_day("first_sale"))
        )
        if commit.has_table(VISITS_TABLE):
            changed, superseded = _compute_session_changes(
                commit, new_visits, days, gap
            )
        else:
            changed = sessions(new_visits, gap)
            superseded = None
        commit.upsert(
            REPORT_TABLE, changed, ["customer_id", "first_sale"], removed=superseded
        )
        append_by_week(commit, VISITS_TABLE, new_visits)

    columns = ["customer_id", "invoice_no", "invoice_date", "revenue"]
    return start(filter_sales(lines).select(columns), folder, process_batch, every)


def _compute_session_changes(
    commit: Commit, new_visits: DataFrame, days: set[int], gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions that contain new visits, and the stored sessions they supersede.

    Session length is unbounded, so the date range widens until no changed session can exceed it.
    """
    padding_days = gap.days + 1
    while True:
        loaded_days = expand_days(days, padding_days, padding_days)
        history = spool(
            semi_join(
                read_days(commit, VISITS_TABLE, loaded_days),
                new_visits,
                ["customer_id"],
            )
        )
        before = sessions(history, gap)
        after = sessions(history.unionByName(new_visits), gap)
        changed = spool(after.exceptAll(before))
        padded_sessions = changed.withColumns(
            {
                "opens": col("first_sale") - lit(gap),
                "closes": col("last_sale") + lit(gap),
            }
        )
        required_days = explode(
            sequence(calendar_day("opens"), calendar_day("closes"))
        ).alias("day")
        if (
            padded_sessions.select(required_days)
            .filter(~is_in_days("day", loaded_days))
            .isEmpty()
        ):
            return changed, before.exceptAll(after)
        padding_days *= 4
