"""Read CSV exports in which each file has its own header.

Spark's CSV reader applies one header to all files by position, which would silently misalign the
columns if a sender reorders them. Here, files of any size are distributed across tasks by line.
A lightweight first pass finds each file's header and counts its lines without parsing records. The
second pass parses each record once and maps its fields to columns using that header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.csv import split_fields
from tillroll.functions.headers import (
    header_problem,
    pick_source_columns,
    source_positions,
)
from tillroll.operators import skew
from tillroll.schema import SOURCE_HEADERS
from tillroll.sources.files import Scan, name_within
from tillroll.storage.folders import list_file_uris
from tillroll.storage.scratch import run_with_metrics

# Broadcast the headers if their text and file names total at most this many bytes, which avoids
# shuffling the lines.
MAX_BROADCAST_BYTES = 128 << 20

_HEADER_FIELD_PATTERN = rf',"?+(?=[A-Za-z])(?i:{"|".join(SOURCE_HEADERS.values())})'


def read_csv(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> Scan:
    """Read the source columns from a folder of CSV files with one record per line.

    Blank lines and a byte order mark are ignored. Empty and missing fields are null, and extra
    fields are dropped. A file whose header lacks a source column yields no lines. To read a subset
    of ``files``, pass their rows from :func:`tillroll.sources.files.read_files`; ``keep`` names the
    columns of ``files`` to add to each line.
    """
    text_df = read_text(spark.read, folder)
    if files is None:
        return scan_text(
            text_df,
            folder,
            list_file_uris(text_df).select(name_within(spark, folder, "uri")),
        )
    # Filter on modification time to prune the file listing, so older files are not reopened.
    received_micros = unix_micros("received_at")
    recent_df = text_df.filter(
        received_micros >= files.agg(F.min(received_micros)).first()[0]
    )
    return scan_text(recent_df, folder, files.select("file_name", *keep), keep)


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every ``line`` in a folder with its file's ``uri``, in batch or streaming mode."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS raw",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_modification_time AS received_at",
    )


def scan_text(
    text_df: DataFrame,
    folder: str,
    files: DataFrame | None = None,
    keep: Sequence[str] = (),
    skip: DataFrame | None = None,
) -> Scan:
    """Parse the lines from :func:`read_text` into source columns.

    If given, ``files`` lists the files to include and ``skip`` those to exclude. Without ``files``,
    ``keep`` may contain only ``received_at``.
    """
    first_lines = _first_line_stats(text_df).select(
        "*", name_within(text_df.sparkSession, folder, "uri")
    )
    if files is not None:
        first_lines = files.join(first_lines.drop("received_at"), "file_name", "left")
    if skip is not None:
        first_lines = first_lines.join(skip, "file_name", "left_anti")
    headers, [header_bytes] = run_with_metrics(
        lambda df: skew.store_summary(df.drop("header"), ["uri"], "n_lines"),
        first_lines.withColumn("header", split_fields(col("header_line")))
        .withColumn("positions", source_positions("header"))
        .withColumn("problem", header_problem("positions")),
        expr(
            "zeroifnull(sum(octet_length(concat_ws('', uri, file_name, header_line))))"
        ),
    )

    lines = text_df.select("uri", "line").filter("trim(line) <> ''")
    can_broadcast = header_bytes <= MAX_BROADCAST_BYTES
    joined_df = (
        lines.join(broadcast(headers.rows), "uri")
        if can_broadcast
        else headers.join_onto(lines)
    )
    # There are no line numbers, so drop every line equal to the header and restore all but the first.
    repeated_headers = expr(
        "explode(array_repeat(header_line, int(header_copies - 1)))"
    )
    records = (
        joined_df.filter("line <> header_line")
        .unionByName(headers.rows.withColumn("line", repeated_headers))
        .filter("problem IS NULL")
        .withColumn("fields", split_fields(col("line")))
        .select("file_name", *pick_source_columns("fields", "positions"), *keep)
    )
    data_rows = "if(problem IS NULL, n_lines - 1, 0) AS data_rows"
    return Scan(records, headers.rows.selectExpr("file_name", "problem", data_rows))


def header_candidate() -> Column:
    """Return ``line`` as ``header_line`` if it contains a source header name, otherwise null."""
    contains_header = concat(lit(","), "line").rlike(_HEADER_FIELD_PATTERN)
    return when(contains_header, col("line")).alias("header_line")


def _first_line_stats(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, its occurrence count and the non-blank line count.

    Only lines that contain a source header name retain their text. All others collapse into one
    group per file block, which keeps the shuffle small.
    """
    file_position = expr("if(place IS NULL, NULL, struct(block_start, place))")
    candidates = (
        lines.select(
            "uri",
            "received_at",
            "block_start",
            header_candidate(),
            when(trim("line") != "", monotonically_increasing_id()).alias("place"),
        )
        .groupBy("uri", "received_at", "header_line", "block_start")
        .agg(F.min("place").alias("place"), count("place").alias("copies"))
        .groupBy("uri", "received_at", "header_line")
        .agg(F.min(file_position).alias("at"), F.sum("copies").alias("copies"))
    )
    return candidates.groupBy("uri", "received_at").agg(
        min_by("header_line", "at").alias("header_line"),
        min_by("copies", "at").alias("header_copies"),
        F.sum("copies").alias("n_lines"),
    )


def read_uniform_csv(
    spark: SparkSession, path: str, infer: bool = True, multiline: bool = False
) -> DataFrame:
    """Read CSV files that share one header, keeping their column names and inferring types.

    Pass the result to :func:`tillroll.operators.lines.normalize`. Schema inference takes an extra
    pass and drops leading zeros from numeric codes; ``infer=False`` reads all columns as strings.
    """
    options = {
        "inferSchema": infer,
        "multiLine": multiline,
        "recursiveFileLookup": True,
    }
    return spark.read.csv(path, header=True, escape='"', enforceSchema=False, **options)


def read_export(
    spark: SparkSession, folders: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of :func:`tillroll.sinks.csv.write_csv`, including multiline values."""
    raw_df = spark.read.csv(
        folders,
        schema=StructType([StructField(name, StringType()) for name in schema.names]),
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    return raw_df.select(*[col(field.name).cast(field.dataType) for field in schema])
