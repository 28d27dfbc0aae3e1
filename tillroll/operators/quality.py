"""Data quality checks on invoice lines: unparseable, missing, duplicate or inconsistent data."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    greatest,
    grouping,
    last_day,
    lit,
    nvl,
    regexp_extract,
    split,
    when,
    xxhash64,
)

from tillroll.functions.aggregates import most_frequent, sum_or_zero
from tillroll.functions.lines import (
    calendar_day,
    all_not_null,
    is_return,
    is_sale,
    month_start,
    revenue,
)
from tillroll.functions.money import ratio, rounded_sum
from tillroll.functions.parsing import PARSERS, is_blank
from tillroll.operators.lines import with_period
from tillroll.operators.ordering import with_running_max
from tillroll.operators.skew import lookup_join
from tillroll.schema import PERIOD_COLUMNS, SOURCE_COLUMNS


def find_invalid_lines(raw_lines: DataFrame) -> DataFrame:
    """Return raw lines with unparseable non-blank values, naming them in ``faulty_columns``."""
    parse_failures = [
        when(~is_blank(col(name)) & parse(col(name)).isNull(), name)
        for name, parse in PARSERS.items()
    ]
    flagged = raw_lines.withColumn("faulty_columns", concat_ws(",", *parse_failures))
    return flagged.filter(col("faulty_columns") != "")


def explode_invalid_values(invalid_lines: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_invalid_lines` into one row per invalid raw value."""
    raw_values = create_map(
        *[part for name in PARSERS for part in (lit(name), col(name))]
    )
    return invalid_lines.withColumn(
        "column_name", explode(split("faulty_columns", ","))
    ).select(
        "file_name",
        "line_no",
        "column_name",
        raw_values[col("column_name")].alias("raw_value"),
    )


def quarantine(raw_lines: DataFrame, path: str) -> DataFrame:
    """Write each invalid line once, with its raw text, and return the invalid values."""
    invalid = find_invalid_lines(raw_lines)
    invalid.write.parquet(path, mode="overwrite")
    return explode_invalid_values(
        raw_lines.sparkSession.read.schema(invalid.schema).parquet(path)
    )


def load_summary(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals per group to reconcile a load against its source."""
    return lines.groupBy(*keys).agg(
        count("*").alias("n_lines"),
        count_if(~all_not_null("invoice_date")).alias("undated_lines"),
        count_if(is_sale()).alias("sales_rows"),
        count_if(is_return()).alias("return_rows"),
        rounded_sum(when(is_sale(), revenue())).alias("total_revenue"),
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Profile each source column: row, null and exact distinct counts, and top value frequency.

    Each column is scanned separately in its native type, so columnar input is read once in total.
    """

    def profile_column(name: str) -> DataFrame:
        is_not_null = all_not_null(name)
        row_count = col("count")
        return (
            lines.groupBy(name)
            .count()
            .agg(
                lit(name).alias("column_name"),
                sum_or_zero(row_count).alias("n_rows"),
                sum_or_zero(when(~is_not_null, row_count)).alias("null_rows"),
                count(name).alias("distinct_values"),
                nvl(F.max(when(is_not_null, row_count)), lit(0)).alias(
                    "top_value_rows"
                ),
            )
        )

    return functools.reduce(DataFrame.unionByName, map(profile_column, SOURCE_COLUMNS))


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return groups of lines that match on all source columns, with the excess revenue they add.

    Duplicates are rare, so candidates are found by hash first and only those are compared in full.
    """
    hashed = lines.withColumn("line_hash", xxhash64(*SOURCE_COLUMNS))
    duplicate_hashes = hashed.groupBy("line_hash").count().filter(col("count") > 1)
    excess_revenue = when(is_sale(), (col("copies") - 1) * revenue()).otherwise(0)
    return (
        lookup_join(hashed, duplicate_hashes, ["line_hash"], "count")
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            count_distinct("received_at").alias("deliveries"),
        )
        .filter(col("copies") > 1)
        .withColumn("excess_revenue", excess_revenue)
    )


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Build one header per non-null invoice number by majority vote, flagging line conflicts."""
    value_counts = (
        lines.filter(all_not_null("invoice_no"))
        .groupingSets(
            [["invoice_no", "customer_id"], ["invoice_no", "country"]],
            "invoice_no",
            "customer_id",
            "country",
        )
        .agg(
            (grouping("country") == 1).alias("by_customer"),
            count("*").alias("n_lines"),
            F.sum(revenue()).alias("amount"),
            F.min("invoice_date").alias("earliest"),
            F.max("invoice_date").alias("latest"),
        )
    )

    def sum_one_grouping_set(name: str) -> Column:
        return sum_or_zero(when(col("by_customer"), col(name))).alias(name)

    has_conflict = (
        ~F.min("earliest").eqNullSafe(F.max("latest"))
        | (count("customer_id") > 1)
        | (count("country") > 1)
    )
    return value_counts.groupBy("invoice_no").agg(
        F.min("earliest").alias("invoice_date"),
        most_frequent("customer_id", "n_lines").alias("customer_id"),
        most_frequent("country", "n_lines").alias("country"),
        sum_one_grouping_set("n_lines"),
        sum_one_grouping_set("amount"),
        is_return().alias("is_return"),
        has_conflict.alias("has_conflict"),
    )


def net_revenue_reconciliation(lines: DataFrame) -> DataFrame:
    """Reconcile monthly gross revenue to the net amount through returns and all other lines."""
    sale_flag = col("is_sale")
    return_flag = col("is_return")
    is_other = ~sale_flag & ~return_flag
    totals_by_type = (
        with_period(lines)
        .groupBy(
            *PERIOD_COLUMNS,
            is_sale().eqNullSafe(True).alias("is_sale"),
            is_return().eqNullSafe(True).alias("is_return"),
        )
        .agg(F.sum(revenue()).alias("amount"), count("*").alias("n_lines"))
    )
    amount = col("amount")
    n_lines = col("n_lines")
    return totals_by_type.groupBy(*PERIOD_COLUMNS).agg(
        sum_or_zero(when(sale_flag, amount)).alias("gross_revenue"),
        sum_or_zero(when(return_flag & ~sale_flag, amount)).alias("returned_amount"),
        sum_or_zero(when(is_other, amount)).alias("other_amount"),
        sum_or_zero(amount).alias("net_amount"),
        sum_or_zero(when(sale_flag & return_flag, n_lines)).alias("both_lines"),
        sum_or_zero(when(is_other, n_lines)).alias("neither_lines"),
    )


def invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence, each of which suggests a missing delivery.

    Returns and adjustments share the same sequence as sales, so a leading letter is ignored.
    """
    number = regexp_extract("invoice_no", r"\A[A-Za-z]?(\d{1,18})\z", 1).try_cast(
        "bigint"
    )
    # A gap opens at an unused number after a used one, and closes at the next used number.
    gap_boundaries = (
        lines.select("invoice_no")
        .distinct()
        .select(number.alias("number"))
        .selectExpr("stack(2, number, true, number + 1, false) AS (number, is_used)")
        .groupBy("number")
        .agg(bool_and("is_used").alias("closes"), (~bool_or("is_used")).alias("opens"))
        .filter("opens OR closes")
    )
    return (
        with_running_max(
            gap_boundaries, [], ["number"], expr("if(opens, number, NULL)")
        )
        .filter("closes AND running IS NOT NULL")
        .selectExpr(
            "running AS first_missing",
            "number - 1 AS last_missing",
            "number - running AS missing",
        )
    )


def month_completeness(
    sales: DataFrame, cutoffs: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Measure late-arriving revenue per month, to show when a monthly report can be trusted.

    ``landed_<n>d`` is the share received within ``n`` days of month end, and ``days_to_complete``
    is the days from month end until the last sale arrived. A share is null until its cutoff is
    reached, as of the latest delivery; ``days_to_complete`` is null until the longest cutoff is.
    """
    lag_days = datediff(calendar_day("received_at"), last_day(calendar_day()))
    arrivals = sales.groupBy(
        month_start().alias("month_start"), lag_days.alias("waited")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.max(calendar_day("received_at")).alias("latest"),
    )

    def share_landed_within(days: int) -> Column:
        landed_revenue = sum_or_zero(when(col("waited") <= days, col("revenue")))
        return ratio(landed_revenue, F.sum("revenue")).alias(f"landed_{days}d")

    monthly = arrivals.groupBy("month_start").agg(
        rounded_sum("revenue").alias("total_revenue"),
        *map(share_landed_within, cutoffs),
        greatest(F.max("waited"), lit(0)).alias("days_to_complete"),
        F.max("latest").alias("latest"),
    )
    age_days = datediff(
        F.max("latest").over(Window.partitionBy()), last_day("month_start")
    )
    min_ages = {f"landed_{days}d": days for days in cutoffs} | {
        "days_to_complete": max(cutoffs)
    }
    masked_columns = {
        name: when(age_days >= days, col(name)) for name, days in min_ages.items()
    }
    return (
        monthly.withColumns(masked_columns)
        .filter(all_not_null("month_start"))
        .drop("latest")
    )
