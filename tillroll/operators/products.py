"""Reports on products and their prices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    expr,
    lag,
    lead,
    lit,
    log,
    rank,
    row_number,
    trim,
    trunc,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.aggregates import most_frequent
from tillroll.functions.lines import (
    calendar_day,
    all_not_null,
    product_code,
    trim_to_null,
)
from tillroll.functions.money import ratio
from tillroll.operators.ordering import with_running_total
from tillroll.operators.skew import lookup_join
from tillroll.schema import PRODUCT_COLUMNS


def product_catalog(sales: DataFrame) -> DataFrame:
    """Return one row per trimmed, case-normalised code, with its most frequent description."""
    description_counts = (
        sales.filter(trim("stock_code") != "")
        .groupBy(
            product_code().alias("product_code"),
            trim_to_null("description").alias("description"),
        )
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    )
    return description_counts.groupBy("product_code").agg(
        most_frequent("description", "n_lines").alias("description"),
        count("description").alias("spellings"),
        F.sum("units").alias("units"),
        F.sum("n_lines").alias("n_lines"),
    )


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Compute the OLS slope and R-squared of log weekly units on log weekly price per stock code.

    Weeks start on Monday, and the weekly price is revenue divided by units. Both estimates are null
    with fewer than three weeks or a constant price. Otherwise, both are 0 if units are constant.
    """
    weekly_sales = (
        sales.filter(all_not_null("stock_code", "invoice_date"))
        .groupBy("stock_code", trunc(calendar_day(), "week"))
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    # Price in integer ten-thousandths, rounded half up. Scaling affects neither slope nor fit.
    price = expr("(cast(revenue * 20000 AS decimal(38, 0)) + units) DIV (2 * units)")
    x, y = log(price), log("units")
    has_estimate = (count("*") >= 3) & (F.min(price) < F.max(price))
    slope = try_divide(covar_pop(x, y), var_pop(x))

    def guard_estimate(value: Column) -> Column:
        return when(
            has_estimate, when(F.min("units") < F.max("units"), value).otherwise(0.0)
        )

    return weekly_sales.groupBy("stock_code").agg(
        count("*").alias("weeks"),
        guard_estimate(slope).alias("elasticity"),
        guard_estimate(slope * try_divide(covar_pop(x, y), var_pop(y))).alias(
            "r_squared"
        ),
    )


def top_products_per_country(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units sold in each country, including ties.

    Spark applies the rank limit in each task before the shuffle by country, so no single task
    receives all of the home market's products.
    """
    by_units = Window.partitionBy("country").orderBy(desc("total_cantidad"))
    return (
        sales.filter(all_not_null("country"))
        .groupBy("country", *PRODUCT_COLUMNS)
        .agg(F.sum("quantity").alias("total_cantidad"))
        .withColumn("rank", rank().over(by_units))
        .filter(col("rank") <= k)
    )


def product_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank stock codes by revenue and assign ABC classes by the share of higher-ranked codes."""
    sales_by_code = sales.filter(all_not_null("stock_code")).groupBy("stock_code")
    cumulative_revenue = with_running_total(
        sales_by_code.agg(F.sum("revenue").alias("revenue")),
        group=[],
        order=[desc("revenue"), "stock_code"],
        weight=col("revenue"),
    )
    running, total = col("running"), col("total")

    def is_prior_share_below(percent: int) -> Column:
        return (running - col("revenue")) * 100 < total * percent

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return cumulative_revenue.select(
        "stock_code",
        "revenue",
        ratio(running, total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def price_levels(sales: DataFrame) -> DataFrame:
    """Compute the exact ``median_price``, price range and line count per stock code.

    The median is derived from cumulative counts over distinct prices, so no single task holds all
    the lines of a high-volume product.
    """
    price_counts = with_running_total(
        sales.filter(all_not_null("stock_code"))
        .groupBy("stock_code", "unit_price")
        .count(),
        group=["stock_code"],
        order=["unit_price"],
        weight=col("count"),
    )
    price = col("unit_price")
    midpoint_offset = col("running") * 2 - col("total")
    middle_sum = F.min(when(midpoint_offset >= 0, price)) + F.min(
        when(midpoint_offset > 0, price)
    )
    return price_counts.groupBy("stock_code").agg(
        (middle_sum * lit(Decimal("0.5"))).alias("median_price"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
        F.sum("count").alias("n_lines"),
    )


def price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their stock code's median."""

    def is_outlier(price_col: str) -> Column:
        median = col("median_price")
        return (col(price_col) > median * factor) | (col(price_col) * factor < median)

    codes_with_outliers = price_levels(sales).filter(
        is_outlier("lowest_price") | is_outlier("highest_price")
    )
    lines = sales.select(
        "invoice_no", "stock_code", "invoice_date", "quantity", "unit_price"
    )
    return (
        lookup_join(lines, codes_with_outliers, ["stock_code"], "n_lines")
        .filter(is_outlier("unit_price"))
        .select(*lines.columns, "median_price")
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stock code's most frequent daily price.

    ``valid_to`` is exclusive. The windows process one row per stock code and day, so their size is
    bounded by the number of days.
    """
    daily_prices = (
        sales.filter(all_not_null("stock_code", "invoice_date"))
        .groupBy("stock_code", calendar_day().alias("day"), "unit_price")
        .count()
        .groupBy("stock_code", "day")
        .agg(most_frequent("unit_price", "count").alias("unit_price"))
    )
    by_day = Window.partitionBy("stock_code").orderBy("day")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    price_changes = daily_prices.withColumns(
        {
            "day_no": row_number().over(by_day),
            "days": count("*").over(all_days),
            "previous_price": lag("unit_price").over(by_day),
        }
    ).filter(~col("previous_price").eqNullSafe(col("unit_price")))
    next_day_no = coalesce(lead("day_no").over(by_day), col("days") + 1)
    return price_changes.select(
        "stock_code",
        col("day").alias("valid_from"),
        lead("day").over(by_day).alias("valid_to"),
        "unit_price",
        (next_day_no - col("day_no")).alias("selling_days"),
    )
