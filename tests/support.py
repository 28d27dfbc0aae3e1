"""Test helpers for building invoice lines and comparing results. All rows are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schema import DELIVERED_LINE_SCHEMA, SOURCE_COLUMNS

LINE_FIELDS = to_arrow_schema(DELIVERED_LINE_SCHEMA)
TEXT_FIELDS = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        **dict.fromkeys(SOURCE_COLUMNS, pa.string()),
    }
)
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def line(
    invoice_no="100",
    stock_code="S1",
    quantity=1,
    price="1",
    at="2024-01-10 10:00",
    **overrides,
):
    """Build a default sale line, with fields overridden by the arguments."""
    return {
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "description": "MUG",
        "quantity": quantity,
        "invoice_date": datetime.fromisoformat(at) if isinstance(at, str) else at,
        "unit_price": None if price is None else Decimal(price),
        "customer_id": 1,
        "country": "France",
        "received_at": datetime(2024, 6, 1),
        **overrides,
    }


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        pa.Table.from_pylist(lines, LINE_FIELDS), DELIVERED_LINE_SCHEMA
    )


def generate_skewed_lines(count, seed):
    """Generate low-cardinality lines; one invoice, stock code and customer each cover a third."""
    rng = random.Random(seed)

    def sample_skewed(hot_value, other_values):
        p = rng.random()
        return None if p < 0.06 else hot_value if p < 0.39 else rng.choice(other_values)

    invoice_nos = [
        f"{prefix}{n}"
        for prefix in ("", "", "", "C", "c", " C")
        for n in range(95, 125)
    ]
    days = [
        datetime(2023, 3, 12, 2) + timedelta(days=n)
        for n in (0, 1, 2, 31, 366, 540, 590, 610)
    ]
    timestamps = [
        day + timedelta(minutes=n) for day in days for n in (0, 29, 30, 60, 91)
    ]
    descriptions = [
        "mug",
        " MUG ",
        "",
        "NULL",
        'TRAY 7", RED',
        "two\nlines",
        "a\\b\tc",
        "見本 🎁",
        "～",
    ]
    lines = [
        line(
            sample_skewed("100", invoice_nos),
            sample_skewed(
                "S1", [*(f"S{n}" for n in range(2, 12)), "s1", " S1 ", "", "007", "é"]
            ),
            sample_skewed(1, [2, 2, 3, 12, 0, -1, -2, -(2**31), 2**31 - 1]),
            sample_skewed(
                "0.005", ["0.004", "1", "1.001", "1.004", "2.55", "0", "-3", "40"]
            ),
            sample_skewed(timestamps[0], timestamps),
            description=sample_skewed("MUG", descriptions),
            customer_id=sample_skewed(1, [*range(-1, 25), 2**40]),
            country=sample_skewed(
                "United Kingdom",
                ["France", "Spain", "Italy", "", "united kingdom", "É"],
            ),
            received_at=rng.choice([datetime(2024, month, 1) for month in (3, 11, 12)]),
        )
        for _ in range(count)
    ]
    duplicates = rng.sample(lines, count // 10)
    return (
        lines
        + duplicates
        + [{**row, "received_at": datetime(2025, 1, 2)} for row in duplicates[::3]]
    )


def write_tables(data_dir, lines, resent=(), text_lines=(), **file_tables):
    """Write the input tables. ``file_tables`` map file names to contents, in arrival order."""
    (data_dir / "invoice_lines.parquet").mkdir(parents=True)
    for part in range(3):
        table = pa.Table.from_pylist(lines[part::3], LINE_FIELDS)
        pq.write_table(
            table, data_dir / "invoice_lines.parquet" / f"part-{part}.parquet"
        )
    pq.write_table(
        pa.Table.from_pylist([*resent], LINE_FIELDS), data_dir / "resent_lines.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist([*text_lines], TEXT_FIELDS),
        data_dir / "text_lines.parquet",
    )
    for name in ("csv_files", "workbook_files", "zip_archives"):
        files = file_tables.get(name, {})
        timestamps = [
            datetime(2023, 12, 30) + timedelta(days=n) for n in range(len(files))
        ]
        columns = {
            "file_name": pa.array([*files], pa.string()),
            "received_at": pa.array(timestamps, pa.timestamp("us")),
            "content": pa.array(
                [*files.values()], "string" if name == "csv_files" else "binary"
            ),
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_files(landing_dir, files):
    """Write files to a landing directory to simulate an upstream delivery."""
    landing_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)


def read_table_rows(data_dir, name="invoice_lines"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [
        _hashable(row) for row in zip(*(c.to_pylist() for c in df.toArrow().columns))
    ]


def row_multiset(df):
    return Counter(rows(df))


def run_sql(data_dir, sql):
    """Run a DuckDB query and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in ("invoice_lines", "resent_lines", "text_lines"):
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        dtypes = [(column[0], str(column[1])) for column in cursor.description]
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in dtypes
        ]
        return columns, [_hashable(row) for row in cursor.fetchall()]


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that column names, types and rows match DuckDB's, up to floating-point rounding."""
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    actual = rows(df)
    if not ordered:
        actual, expected = (
            sorted(records, key=_sort_key) for records in (actual, expected)
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx(v) if isinstance(v, float) else v for v in expected_row
            )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_files(directory, pattern="*"):
    """Map each matching file under a directory to its modification time."""
    files = (path for path in Path(directory).rglob(pattern) if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def _approx(value):
    return pytest.approx(value, rel=1e-14, abs=0)


def _hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row):
    return [(value is not None, 0 if value is None else value) for value in row]
