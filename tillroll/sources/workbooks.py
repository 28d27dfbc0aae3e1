"""Read the active sheets of many workbooks in parallel.

A workbook is compressed and not splittable, so the work is distributed by file. Python tasks only
decode cells and emit them in pages. Row numbering, header matching, column selection and dropping
the pages of a partially decoded sheet are all done in Spark.
"""

from collections.abc import Callable, Iterator
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, posexplode, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.headers import (
    header_problem,
    pick_source_columns,
    source_positions,
)
from tillroll.sources.archives import ZIP_ERRORS, extract_first_member
from tillroll.sources.batches import to_arrow_batches
from tillroll.sources.files import Scan
from tillroll.sources.xlsx import ActiveSheet
from tillroll.storage.scratch import run_with_metrics, spool

PAGE_ROWS = 2_000
_BYTES_PER_CELL = 64

_PAGE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "last_row": pa.int64(),
        "rows_before": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)
_ARCHIVE_ERROR_MESSAGES = {
    "unreadable": "unreadable archive",
    "no_workbook": "no workbook in the archive",
}


def read_pages(workbooks: DataFrame) -> DataFrame:
    """Decode workbooks (``file_name``, ``content``) into pages of at most ``PAGE_ROWS`` rows.

    Each page includes its sheet's header to avoid a join. The final page of each file holds its
    ``last_row``, or the ``problem`` if decoding failed. Decoding is expensive, so it runs eagerly
    and the pages are materialized.
    """
    return _decode_files(workbooks, workbook_pages)


def read_archived_pages(archives: DataFrame) -> DataFrame:
    """Decode the first workbook in each ZIP archive into pages, as in :func:`read_pages`."""
    return _decode_files(archives, _read_archive_pages)


def get_sheet_rows(pages: DataFrame) -> DataFrame:
    """Return ``file_name``, ``row_no`` and string ``cells`` for every row, including the header."""
    return _explode_numbered_rows(pages).select("file_name", "row_no", "cells")


def get_file_statuses(pages: DataFrame) -> DataFrame:
    """Return one row per file, with any read error in ``problem``."""
    return pages.where(col("last_row").isNotNull()).drop("rows", "rows_before")


def scan_pages(pages: DataFrame) -> Scan:
    """Extract the source columns and ``row_no`` of every data row, using each sheet's header."""
    pages = pages.withColumn("positions", source_positions("header")).withColumn(
        "problem", coalesce("problem", header_problem("positions"))
    )
    is_valid = col("problem").isNull()
    data_rows = when(is_valid, col("last_row") - 1).otherwise(0)
    rows = _explode_numbered_rows(pages.where(is_valid)).where(col("row_no") > 1)
    return Scan(
        lines=rows.select(
            "file_name", "row_no", *pick_source_columns("cells", "positions")
        ),
        files=get_file_statuses(pages).select(
            "file_name", "problem", data_rows.alias("data_rows")
        ),
    )


def _explode_numbered_rows(pages: DataFrame) -> DataFrame:
    rows = pages.select("*", posexplode("rows").alias("at", "cells"))
    return rows.withColumn("row_no", col("rows_before") + col("at") + 1)


def _decode_files(
    files: DataFrame, page_reader: Callable[[bytes], Iterator[dict]]
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            {"file_name": name.as_py(), **page}
            for batch in batches
            for name, content in zip(*batch.columns)
            for page in page_reader(content.as_py())
        )
        return to_arrow_batches(
            pages,
            _PAGE_SCHEMA,
            lambda page: _BYTES_PER_CELL * sum(map(len, page["rows"])),
        )

    decoded_df = files.select("file_name", "content").mapInArrow(
        decode_batches, from_arrow_schema(_PAGE_SCHEMA)
    )
    is_partial_failure = expr("problem IS NOT NULL AND rows_before > 0")
    pages, [n_partial_failures] = run_with_metrics(
        spool, decoded_df, count_if(is_partial_failure)
    )
    if not n_partial_failures:
        return pages
    error_pages = pages.where(is_partial_failure)
    return pages.join(
        spool(error_pages.select("file_name")), "file_name", "left_anti"
    ).union(error_pages)


def workbook_pages(content: bytes) -> Iterator[dict]:
    """Lazily decode a workbook, yielding each page once it is full."""
    header = []
    rows = []
    row_offset = 0
    problem = None
    try:
        for row in ActiveSheet(content).rows():
            if len(rows) == PAGE_ROWS:
                yield {"header": header, "rows_before": row_offset, "rows": rows}
                rows, row_offset = [], row_offset + PAGE_ROWS
            header = header if rows or row_offset else row
            rows.append(row)
    except (*ZIP_ERRORS, ParseError, LookupError) as error:
        header, rows, problem = [], [], f"unreadable workbook: {error}"
    status = {"problem": problem, "last_row": 0 if problem else row_offset + len(rows)}
    yield {"header": header, "rows_before": row_offset, "rows": rows, **status}


def _read_archive_pages(content: bytes) -> Iterator[dict]:
    member = extract_first_member(content)
    if problem := _ARCHIVE_ERROR_MESSAGES.get(member["status"]):
        yield {
            "header": [],
            "rows_before": 0,
            "rows": [],
            "problem": problem,
            "last_row": 0,
        }
    else:
        yield from workbook_pages(member["content"])
