"""Tests for CSV ingestion and validation. The edge-case and malformed files are synthetic."""

import csv
import gzip
import io
import itertools
import re
from collections import Counter
from operator import itemgetter

import pytest

from tests import plain
from tests.support import (
    row_multiset,
    write_landing_files,
    rows,
    read_table_rows,
    write_tables,
)
from tillroll.queries import files as queries
from tillroll.session import settings
from tillroll.sources.csv import read_csv
from tillroll.sources.csv_audit import check_files, describe_columns, read_inferred

HEADER = ",".join(plain.HEADERS)
QUOTED_HEADER = ",".join(f'"{name}"' for name in plain.HEADERS)
RECORD = "100,007,MUG,2,2024-01-10 10:00:00,1.5,7,France"
EDGE_CASE_FILES = {
    "plain.csv": f"{HEADER}\r\n{RECORD}\r\n{RECORD}\r\n",
    "plain (copy) [1].csv": f"{HEADER}\r\n{RECORD}\r\n{RECORD}\r\n",
    "_a/b:c 100%+é.csv": f"\ufeff\n  \r\n{HEADER.lower()}\n\n{RECORD}\n \n\t\n1,2",
    "repeats.csv": f"{HEADER}\n{RECORD}\n{HEADER}\n{HEADER}\r\n{RECORD},extra,fields\n,,,,,,,\n",
    "quoted.csv": QUOTED_HEADER + '\n"1",""," a ""b"", c\\",""""," ",7" x,",",""\n',
    "reordered.csv": f",Country,Country,{HEADER}\nx,first,second,{RECORD}\n",
    "country in text.csv": f"{HEADER}\n1,S,COUNTRY MUG,1,,1,1,x\n1,S,\"{'long, ' * 3000}\"\n",
    "types.csv": "a,b,c,d,e,f,g\n+1,2147483648,1e3,2024-02-29 10:00:00, 1,,99999999999999999999\n"
    "-2,1,NaN,,2,,1\n",
    "header only.csv": HEADER,
    "lacks two.csv": f"InvoiceNo,StockCode,Description,Quantity,CustomerID,Country\n{HEADER}\n",
    "title first.csv": f"Export of Monday\n{HEADER}\n{RECORD}\n",
    "empty.csv": "",
    "blank.csv": "\ufeff \r\n\n",
}


@pytest.fixture(scope="module", params=["test tables", "odd files", "no files"])
def folder(request, data_dir, empty_dir, tmp_path_factory):
    if request.param == "odd files":
        return write_tables(
            tmp_path_factory.mktemp("odd_csv"), [], csv_files=EDGE_CASE_FILES
        )
    return data_dir if request.param == "test tables" else empty_dir


@pytest.fixture(autouse=True, params=["in one piece", "shared among tasks"])
def way_of_reading(request, spark, monkeypatch):
    split_conf = {}
    if request.param == "shared among tasks":
        monkeypatch.setattr("tillroll.sources.csv.MAX_BROADCAST_BYTES", 0)
        split_conf = {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "0",
        }
    with settings(spark, split_conf):
        yield


def records_by_file(folder):
    files = read_table_rows(folder, "csv_files")
    return {file["file_name"]: plain.csv_records(file["content"]) for file in files}


def test_scan_matches_python_csv_reader(spark, folder):
    expected = Counter(
        (name, *fields)
        for name, records in records_by_file(folder).items()
        for fields in plain.source_fields(records)
    )
    assert row_multiset(queries.csv_scan(spark, folder)) == expected


def test_file_check_matches_python(spark, folder):
    files = sorted(
        read_table_rows(folder, "csv_files"), key=itemgetter("received_at", "file_name")
    )
    expected, first_file_by_content = Counter(), {}
    for file in files:
        records = plain.csv_records(file["content"])
        missing = ",".join(plain.missing_headers(records)) or None
        status = "empty" if not records else "missing_columns" if missing else "ok"
        ragged_count = sum(len(record) != len(records[0]) for record in records)
        duplicate_of = first_file_by_content.get(file["content"])
        first_file_by_content.setdefault(file["content"], file["file_name"])
        expected[
            file["file_name"],
            status,
            missing,
            len(records[1:]),
            ragged_count,
            duplicate_of,
        ] += 1
    assert row_multiset(queries.csv_file_check(spark, folder)) == expected


def narrowest_type(values):
    def is_integer(text, bits):
        return re.fullmatch(r"[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits

    type_checks = {
        "int": lambda text: is_integer(text, 31),
        "bigint": lambda text: is_integer(text, 63),
        "double": lambda text: text in ("NaN", "Infinity")
        or plain.number(text) is not None,
        "timestamp": lambda text: "-" in text and plain.moment(text),
    }
    if values and all(value == value.strip(" ") for value in values):
        return next(
            (
                name
                for name, is_valid in type_checks.items()
                if all(map(is_valid, values))
            ),
            "string",
        )
    return "string"


def test_inferred_types_match_python(spark, folder):
    expected = Counter(
        (
            name,
            i + 1,
            column,
            narrowest_type([r[i] for r in records[1:] if any(r[i : i + 1])]),
        )
        for name, records in records_by_file(folder).items()
        for i, column in enumerate(records[0] if records else [])
    )
    assert row_multiset(queries.csv_schema_inference(spark, folder)) == expected


def test_rejected_files_report_missing_columns(spark, tmp_path):
    names = ["plain.csv", "lacks two.csv", "empty.csv", "header only.csv"]
    scan = read_csv(
        spark,
        write_landing_files(tmp_path, {name: EDGE_CASE_FILES[name] for name in names}),
    )
    assert set(rows(scan.files)) == {
        ("plain.csv", None, 2),
        ("header only.csv", None, 0),
        ("lacks two.csv", "missing columns: InvoiceDate,UnitPrice", 0),
        ("empty.csv", f"missing columns: {HEADER}", 0),
    }


def test_reads_large_file_split_across_partitions(spark, tmp_path, as_on_a_cluster):
    body = "".join(f"Spain,{n},S{n},MUG,1,,1,1\n" for n in range(400))
    header = "Country," + HEADER.removesuffix(",Country")
    content = "\n" * 1500 + f"{header}\n{body}{header}\n{body}"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        scan = read_csv(spark, write_landing_files(tmp_path, {"large.csv": content}))
        actual = row_multiset(scan.lines.drop("file_name"))
    assert actual == Counter(plain.source_fields(plain.csv_records(content)))
    assert row_multiset(scan.lines.drop("file_name")) == actual


def test_reads_gzip_compressed_files(spark, tmp_path):
    content = EDGE_CASE_FILES["reordered.csv"]
    files = {
        "a.csv": content,
        "b.csv.gz": gzip.compress(content.encode()),
        "c.csv.gz": b"",
    }
    scan = read_csv(spark, write_landing_files(tmp_path, files))
    assert sorted(rows(scan.lines.select("file_name", "country"))) == [
        ("a.csv", "first"),
        ("b.csv.gz", "first"),
    ]
    assert rows(scan.files.filter("problem IS NOT NULL").select("file_name")) == [
        ("c.csv.gz",)
    ]


def test_fields_with_special_characters_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product('",\\ a', repeat=n)
    ]
    records = [tuple(values[i : i + 8]) for i in range(len(values) - 7)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([plain.HEADERS, *records])
    scan = read_csv(
        spark, write_landing_files(tmp_path, {"awkward.csv": buffer.getvalue()})
    )
    assert row_multiset(scan.lines.drop("file_name")) == Counter(records)


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    content = (
        f'{HEADER}\n1,S1,"never closed,1,,1,1,x\n2,S2,lone\rreturn,1,,1,1,x\n3,S3,"cut'
    )
    scan = read_csv(spark, write_landing_files(tmp_path, {"broken.csv": content}))
    actual = dict(rows(scan.lines.select("invoice_no", "description")))
    assert actual.keys() == {"1", "2", "3"}
    assert actual["2"] == "lone\rreturn"


def test_file_check_reads_same_input_as_loader(spark, tmp_path):
    files = {
        "a.csv": EDGE_CASE_FILES["repeats.csv"],
        "b.csv": "",
        "sub/a.csv.gz": gzip.compress(EDGE_CASE_FILES["repeats.csv"].encode()),
        "x.csv": f"{HEADER}\n1\n2\n2\n1\n",
        "y.csv": f"{HEADER}\n2\n1\n1\n2\n",
    }
    assert sorted(
        rows(
            check_files(spark, write_landing_files(tmp_path, files)).drop(
                "missing_columns"
            )
        )
    ) == [
        ("a.csv", "ok", 5, 1, None),
        ("b.csv", "empty", 0, 0, None),
        ("sub/a.csv.gz", "ok", 5, 1, None),
        ("x.csv", "ok", 4, 4, None),
        ("y.csv", "ok", 4, 4, None),
    ]


@pytest.mark.parametrize(
    ("ending", "names"),
    [
        ("/", ["day=1/a b/x.csv", "day=2/x.csv", "x.csv"]),
        ("/day*", ["day=1/a b/x.csv", "day=2/x.csv"]),
        ("/day=2/x.csv", ["x.csv"]),
    ],
)
def test_file_name_is_relative_to_input_directory(spark, tmp_path, ending, names):
    files = dict.fromkeys(
        ["x.csv", "day=1/a b/x.csv", "day=2/x.csv"], f"{HEADER}\n{RECORD}"
    )
    scan = read_csv(spark, write_landing_files(tmp_path / "in é", files) + ending)
    assert sorted(rows(scan.files)) == [(name, None, 1) for name in names]
    assert sorted(rows(scan.lines)) == [(name, *RECORD.split(",")) for name in names]


def test_types_are_inferred_across_all_files(spark, tmp_path):
    header = "small,wide,real,time,padded,no.values\n"
    files = {
        "a.csv": f'{header}1,1,1,2024-03-10 02:30:00,1,""\n+1,1,1.0,,NULL,\n',
        "b.csv": f"{header},2147483648,NaN,2024-03-10 03:30:00, 1,\n",
    }
    assert rows(
        describe_columns(read_inferred(spark, write_landing_files(tmp_path, files)))
    ) == [
        (1, "small", "int", 3, 1, 1),
        (2, "wide", "bigint", 3, 0, 2),
        (3, "real", "double", 3, 0, 2),
        (4, "time", "timestamp", 3, 1, 2),
        (5, "padded", "string", 3, 0, 3),
        (6, "no.values", "string", 3, 3, 0),
    ]


def test_type_inference_includes_last_record(spark, tmp_path):
    timestamp = "2024-03-10 02:30:00"
    cases = [
        ("1", "", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "C1", "string"),
        ("1.5", "Infinity", "double"),
        ("1.5", "7", "double"),
        ("1.5", '""', "double"),
        ("1.5", " 1.5", "string"),
        ("1.5", timestamp, "string"),
        (timestamp, "", "timestamp_ntz"),
        (timestamp, "2024-02-30 02:30:00", "string"),
        (timestamp, "1", "string"),
        ("MUG", "1", "string"),
        ("", "1", "int"),
        ("", timestamp, "timestamp_ntz"),
        ("", "", "string"),
    ]
    base_record, last_record, expected_types = zip(*cases)
    header = [f"field {i}" for i in range(len(cases))]
    records = [
        header,
        *[base_record] * 1500,
        base_record[:2],
        [*base_record, "surplus"],
        last_record,
    ]
    df = read_inferred(
        spark,
        write_landing_files(tmp_path, {"a.csv": "\n".join(map(",".join, records))}),
    )
    assert df.dtypes == list(zip(header, expected_types))
    assert len(rows(df)) == 1503
