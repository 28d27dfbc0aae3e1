"""Extract one workbook per ZIP archive, in parallel on the executors."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sources.batches import to_arrow_batches
from tillroll.sources.files import read_files

# Exceptions zipfile raises for truncated, corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

# Spark's size limit for a single value. Larger members are marked unreadable and not extracted.
MAX_MEMBER_BYTES = 2**31 - 2**20

_MEMBER_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "member": pa.string(),
        "content": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, input_dir: str, suffix: str = ".xlsx"
) -> DataFrame:
    """Read the archives in ``input_dir`` and apply :func:`extract_members`."""
    return extract_members(read_files(spark, input_dir), suffix)


def extract_members(archives_df: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Extract each archive's first member whose name ends in ``suffix`` (case-insensitive).

    Returns ``file_name``, ``status`` (ok, no_workbook or unreadable) and, when the status is ok,
    the ``member`` name and its decompressed ``content``.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            {"file_name": name.as_py(), **extract_first_member(content.as_py(), suffix)}
            for batch in batches
            for name, content in zip(*batch.columns)
        )
        return to_arrow_batches(
            members, _MEMBER_SCHEMA, lambda row: len(row.get("content", b""))
        )

    return archives_df.select("file_name", "content").mapInArrow(
        extract_partition, from_arrow_schema(_MEMBER_SCHEMA)
    )


def extract_first_member(content: bytes, suffix: str = ".xlsx") -> dict:
    """Return an archive's ``status`` and, if ok, its first matching ``member`` and ``content``."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in archive.infolist():
                if entry.filename.lower().endswith(suffix.lower()):
                    if entry.file_size > MAX_MEMBER_BYTES:
                        return {"status": "unreadable"}
                    member_content = archive.read(entry)
                    return {
                        "status": "ok",
                        "member": entry.filename,
                        "content": member_content,
                    }
    except ZIP_ERRORS:
        return {"status": "unreadable"}
    return {"status": "no_workbook"}
