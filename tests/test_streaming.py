"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import (
    LINE_FIELDS,
    assert_matches_sql,
    row_multiset,
    line,
    get_physical_plan,
    rows,
    read_table_rows,
    write_tables,
)
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.ordering import top_k_per_group
from tillroll.queries import streams
from tillroll.streaming import reports
from tillroll.streaming.alerts import track_quick_returns
from tillroll.streaming.ingest import ingest_csv
from tillroll.streaming.runner import read_invoice_line_stream
from tillroll.streaming.sessions import track_sessions
from tillroll.streaming.trending import track_trending_products

STREAMS = [
    (
        streams.stream_monthly_revenue,
        reports.track_monthly_revenue,
        streams.MONTHLY_SALES_SQL,
    ),
    (
        streams.stream_customer_profile,
        reports.track_customer_profiles,
        streams.DATED_PROFILES_SQL,
    ),
    (
        streams.stream_return_rate,
        reports.track_return_rates,
        streams.COUNTRY_RETURN_RATES_SQL,
    ),
    (streams.stream_trending_products, track_trending_products, streams.TRENDING_SQL),
    (streams.stream_customer_sessions, track_sessions, streams.CUSTOMER_SESSIONS_SQL),
    (streams.stream_quick_returns, track_quick_returns, streams.QUICK_RETURNS_SQL),
]
parametrize_streams = pytest.mark.parametrize(
    ("query", "track", "sql"), STREAMS, ids=[query.__name__ for query, _, _ in STREAMS]
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that streams each list of lines as a micro-batch and returns the report."""
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()

    def run_stream(track, *batches):
        for batch in batches:
            file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(batch, LINE_FIELDS), landing_dir / file_name
            )
        track(
            read_invoice_line_stream(spark, str(landing_dir), files_per_batch=1),
            store_path,
        ).awaitTermination()
        return cast_decimals_to_double(reports.read_report(spark, store_path))

    return run_stream


@parametrize_streams
def test_matches_sql_on_small_tables(spark, small_dir, query, track, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


@parametrize_streams
def test_matches_sql_on_empty_tables(spark, empty_dir, query, track, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)


@parametrize_streams
def test_recovers_from_crashes_with_out_of_order_data(
    feed, messy_dir, stop_at_commit, query, track, sql
):
    lines = read_table_rows(messy_dir)
    with stop_at_commit(2):
        feed(track, lines[0::4], lines[1::4], lines[2::4])
    with stop_at_commit(2, published=True):
        feed(track)
    assert_matches_sql(feed(track, lines[3::4]), messy_dir, sql)


def test_late_event_merges_two_sessions(feed):
    def make_sale(invoice_no, minutes, **overrides):
        return line(invoice_no, at=start + timedelta(minutes=minutes), **overrides)

    def update_sessions(*lines):
        return sorted(rows(feed(track_sessions, list(lines)).drop("revenue")))

    start = datetime(2024, 1, 31, 23, 20)
    end = start + timedelta(minutes=60)
    other_session = (2, start, start, 1, 1)
    before_merge = update_sessions(
        make_sale("A", 0), make_sale("A", 60), make_sale("B", 0, customer_id=2)
    )
    assert before_merge == [(1, start, start, 1, 1), (1, end, end, 1, 1), other_session]
    assert update_sessions(make_sale(None, 30)) == [
        (1, start, end, 1, 3),
        other_session,
    ]


def test_return_matches_late_arriving_purchase(feed):
    def update_alerts(*lines):
        return sorted(
            rows(feed(track_quick_returns, list(lines)).select("sale_no", "return_no"))
        )

    return_line = line("C1", quantity=-1, at="2024-03-10 12:00")
    assert update_alerts(return_line) == []
    purchases = [
        line("too early", at="2024-03-09 11:59"),
        line("a day before", at="2024-03-09 12:00"),
        line("same minute", at="2024-03-10 12:00"),
        line("afterwards", at="2024-03-10 12:01"),
    ]
    expected = [("a day before", "C1"), ("same minute", "C1")]
    assert update_alerts(*purchases) == expected
    assert (
        update_alerts(return_line, line("same minute", at="2024-03-10 11:00"))
        == expected
    )


@pytest.mark.parametrize("stream", STREAMS[3:], ids=lambda stream: stream[0].__name__)
def test_micro_batch_prunes_distant_week_partitions(
    feed, tmp_path, monkeypatch, stream
):
    def make_sale_and_return(month, day=15):
        ts = datetime(2024, month, day)
        return [
            line(f"{month}/{day}", at=ts),
            line(f"C{month}/{day}", quantity=-1, at=ts),
        ]

    monkeypatch.setattr("tillroll.storage.store.FOLDERS_PER_TIER", 3)
    _, track, sql = stream
    batches = [
        make_sale_and_return(month) + make_sale_and_return(month + 6)
        for month in range(1, 5)
    ]
    feed(track, *batches)
    batch_week = (datetime(2024, 2, 15) - datetime(1970, 1, 1)).days // 7
    stored_files = (tmp_path / "store").rglob("week=*/*.parquet")
    distant_files = [
        path for path in stored_files if abs(int(path.parent.name[5:]) - batch_week) > 2
    ]
    # Corrupt these files so the micro-batch fails if it reads any of them.
    for path in distant_files:
        path.write_bytes(b"spoiled")

    late_batch = make_sale_and_return(2, 16)
    reference_dir = write_tables(
        tmp_path / "all", [row for batch in [*batches, late_batch] for row in batch]
    )
    assert len({path.parent.name for path in distant_files}) == 7
    assert_matches_sql(feed(track, late_batch), reference_dir, sql)


def test_multi_day_session_extends_at_both_ends(feed):
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=30 * n) for n in range(300)]
    lines = [line(at=ts) for ts in timestamps]
    actual = feed(track_sessions, lines[1:-1], lines[-1:], lines[:1])
    assert rows(actual) == [(1, timestamps[0], timestamps[-1], 1, 300, 300)]


def test_trending_partition_size_stays_bounded_as_history_grows(
    feed, tmp_path, monkeypatch
):
    plans, partition_sizes = [], []

    def spy_top_k_per_group(windows, *args):
        plans.append(get_physical_plan(windows))
        partition_sizes.append(row_multiset(windows.select(spark_partition_id())))
        return top_k_per_group(windows, *args)

    monkeypatch.setattr(
        "tillroll.streaming.trending.PAIRS_PER_TASK", 700, raising=False
    )
    monkeypatch.setattr(
        "tillroll.streaming.trending.top_k_per_group", spy_top_k_per_group
    )
    lines = [line(stock_code=f"S{n}", quantity=n % 50 + 1) for n in range(1500)]
    actual = feed(track_trending_products, lines[:300], lines[300:-1], lines[-1:])

    assert_matches_sql(
        actual, write_tables(tmp_path / "all", lines), streams.TRENDING_SQL
    )
    assert [sizes.total() for sizes in partition_sizes] == [7 * 300, 7 * 1499, 7 * 1500]
    assert all(max(sizes.values()) < 2 * 700 for sizes in partition_sizes)
    assert all(
        plan.count("Exchange") == 1 and "Aggregate" not in plan for plan in plans
    )


def test_trending_counts_duplicates_and_skips_lines_with_null_fields(feed):
    invalid_lines = [
        line(stock_code=None),
        line(at=None),
        line(quantity=None),
        line(price=None),
    ]
    max_quantity_line = line(quantity=2**31 - 1)
    empty_code_line = line(stock_code="")
    actual = feed(
        track_trending_products,
        [max_quantity_line, max_quantity_line, empty_code_line, *invalid_lines],
        invalid_lines,
        [max_quantity_line],
    )
    assert row_multiset(actual.drop("window_start")) == {
        (1, "S1", 3 * (2**31 - 1)): 7,
        (2, "", 1): 7,
    }


@pytest.mark.parametrize("days", [1, 3])
def test_trending_windows_handle_gaps_in_sales(feed, tmp_path, days):
    sale_days = [1, 2, 4, 7, 11, 11, 20]
    lines = [line(quantity=day % 2 + 1, at=datetime(2024, 3, day)) for day in sale_days]
    actual = feed(partial(track_trending_products, days=days), lines[1::2], lines[::2])
    sql = streams.TRENDING_SQL.replace("range(7)", f"range({days})")
    assert_matches_sql(actual, write_tables(tmp_path / "all", lines), sql)
