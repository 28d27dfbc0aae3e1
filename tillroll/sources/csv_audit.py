"""Pre-load validation and column type inference for landed CSV files.

As in loading, files are read line by line, so they can be of any size and can be compressed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.csv import split_fields
from tillroll.functions.headers import missing_columns, source_positions
from tillroll.functions.parsing import INTEGER, ISO_DATE, NUMBER
from tillroll.operators.skew import lookup_join
from tillroll.sources.csv import header_candidate, read_text, read_uniform_csv
from tillroll.sources.files import name_within, read_files
from tillroll.storage.scratch import checkpoint

# Candidate types, narrowest first, each with its flag in a value's bitmask of compatible types.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}
_NOT_FINITE = ["NaN", "Infinity"]
# Number of records sampled before the full scan. Affects performance, never the inferred types.
_INFERENCE_SAMPLE_SIZE = 1_000


def check_files(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Report each file's status, missing columns, total and ragged records, and the file it duplicates.

    Among identical files, the one received first is the original. To override the files'
    modification times, pass ``files`` with ``file_name``, ``size`` and ``received_at``.
    """
    files = read_files(spark, folder) if files is None else files
    status = (
        when(col("n_lines").isNull(), "empty")
        .when(col("missing_columns").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    file_stats = _compute_file_stats(read_text(spark.read, folder)).select(
        "*", name_within(spark, folder, "uri")
    )
    checked_files = checkpoint(
        files.select("file_name", "received_at", "size")
        .join(file_stats, "file_name", "left")
        .withColumn("header", split_fields(col("opening.first.header_line")))
        .withColumn("positions", source_positions("header"))
        .withColumn("missing_columns", missing_columns("positions"))
        .withColumns({"status": status, "digest": zeroifnull("digest")})
    )
    originals = checked_files.groupBy("size", "digest").agg(
        min_by("file_name", struct("received_at", "file_name")).alias("original"),
        count("*").alias("copies"),
    )
    duplicate_groups = originals.filter("copies > 1")
    return lookup_join(
        checked_files, duplicate_groups, ["size", "digest"], "copies", "left"
    ).selectExpr(
        "file_name",
        "status",
        "missing_columns",
        "zeroifnull(n_lines - 1) AS records",
        "zeroifnull(n_lines - opening.n_lines) AS ragged_records",
        "nullif(original, file_name) AS copy_of",
    )


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type compatible with all raw values in each column of each file."""
    lines = read_text(spark.read, folder).filter("trim(line) <> ''")
    cells = posexplode(split_fields(col("line"))).alias("at", "value")
    type_mask = _compatible_types(col("value"))
    headers = (
        lines.withColumn("place", monotonically_increasing_id())
        .groupBy("uri")
        .agg(min_by("line", struct("block_start", "place")).alias("line"))
        .select("uri", cells)
        .select(
            "uri",
            "at",
            expr("nullif(value, '') AS column_name"),
            type_mask.alias("header_fits"),
        )
    )
    # The counts include the header row, so ignore any type mask that comes only from the header.
    return (
        lines.select("uri", cells)
        .groupBy("uri", "at", type_mask.alias("fits"))
        .count()
        .join(headers, ["uri", "at"])
        .groupBy("uri", "at", "column_name")
        .agg(
            _narrowest_type(
                expr("if(count = 1 AND fits = header_fits, NULL, fits)")
            ).alias("type")
        )
        .select(
            name_within(spark, folder, "uri"),
            (col("at") + 1).alias("column_no"),
            "column_name",
            col("type").alias("inferred_type"),
        )
    )


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read files that share one header, casting each column to its narrowest compatible type.

    Unlike Spark's schema inference, this checks values exactly as written and keeps timestamps
    timezone-naive.
    """
    raw_df = read_uniform_csv(spark, folder, infer=False)
    positional_df = raw_df.toDF(
        *(f"column_{index}" for index in range(len(raw_df.columns)))
    )
    values = [nullif(name, lit("")) for name in positional_df.columns]
    dtypes = _infer_column_types(positional_df)
    casts = (
        v.cast("timestamp_ntz" if dtype == "timestamp" else dtype)
        for v, dtype in zip(values, dtypes)
    )
    return positional_df.select(*casts).toDF(*raw_df.columns)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column from :func:`read_inferred`: type and row, null and exact distinct counts."""
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    column_stats = (
        struct(
            lit(index + 1).alias("column_no"),
            lit(name).alias("column_name"),
            lit(dtype.removesuffix("_ntz")).alias("inferred_type"),
            count("*").alias("n_rows"),
            (count("*") - count(f"column_{index}")).alias("null_rows"),
            count_distinct(f"column_{index}").alias("distinct_values"),
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return positional_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def _compute_file_stats(text_df: DataFrame) -> DataFrame:
    """Compute each file's order-sensitive ``digest``, non-blank ``n_lines`` and ``opening``.

    ``opening`` holds the first non-blank line and the number of lines with the same field count.
    Numbering the lines within each block shuffles only a hash and a field count per data line.
    """
    is_non_blank = col("width").isNotNull()
    block_row_number = row_number().over(
        Window.partitionBy("uri", "block_start").orderBy("place")
    )
    return (
        text_df.select(
            "uri",
            "block_start",
            monotonically_increasing_id().alias("place"),
            xxhash64("raw").alias("hash"),
            when(trim("line") != "", size(split_fields(col("line")))).alias("width"),
            header_candidate(),
        )
        .withColumn("place", block_row_number)
        .groupBy("uri", "width")
        .agg(
            count("*").alias("n_lines"),
            bit_xor(xxhash64("block_start", "place", "hash")).alias("digest"),
            F.min(struct("block_start", "place", "header_line")).alias("first"),
        )
        .groupBy("uri")
        .agg(
            bit_xor("digest").alias("digest"),
            F.min(when(is_non_blank, struct("first", "n_lines"))).alias("opening"),
            F.sum(when(is_non_blank, col("n_lines"))).alias("n_lines"),
        )
    )


def _infer_column_types(raw_df: DataFrame) -> list[str]:
    """Infer the narrowest type compatible with all values in each column.

    A single incompatible value rules out a type, so the full scan only needs to test the candidate
    types that remain after sampling the first records.
    """
    values = [col(name) for name in raw_df.columns]
    sample_df = raw_df.coalesce(1).limit(_INFERENCE_SAMPLE_SIZE)
    candidate_masks = sample_df.agg(
        *(bit_and(_compatible_types(value)) for value in values)
    ).first()
    type_masks = (
        _compatible_types_among(value, mask)
        for value, mask in zip(values, candidate_masks)
    )
    return list(raw_df.agg(*map(_narrowest_type, type_masks)).first())


def _narrowest_type(fits: Column) -> Column:
    common_mask = bit_and(fits)
    candidates = [
        when(common_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def _compatible_types_among(value: Column, candidate_mask: int | None) -> Column:
    """Like :func:`_compatible_types`, but skip ruled-out types when at most one candidate remains."""
    checks_by_mask = {
        0: lit(False),
        _TYPE_BITS["double"]: value.rlike(NUMBER) | value.isin(_NOT_FINITE),
        _TYPE_BITS["timestamp"]: _is_timestamp(value),
    }
    if candidate_mask not in checks_by_mask:
        return _compatible_types(value)
    return when(checks_by_mask[candidate_mask], candidate_mask).when(value != "", 0)


def _compatible_types(value: Column) -> Column:
    double_mask = _TYPE_BITS["double"]
    bigint_mask = _TYPE_BITS["bigint"] | double_mask
    int_mask = _TYPE_BITS["int"] | bigint_mask
    integral_mask = (
        when(value.try_cast("bigint").between(-(2**31), 2**31 - 1), int_mask)
        .when(value.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        when(value.isin(_NOT_FINITE), double_mask)
        # Letters sort after signs, decimal points and digits, so most text skips the regex checks.
        .when(value >= "A", 0)
        .when(value.rlike(INTEGER), integral_mask)
        .when(value.rlike(NUMBER), double_mask)
        .when(_is_timestamp(value), _TYPE_BITS["timestamp"])
        .when(value != "", 0)
    )


def _is_timestamp(value: Column) -> Column:
    return value.rlike(ISO_DATE) & value.try_cast("timestamp_ntz").isNotNull()
