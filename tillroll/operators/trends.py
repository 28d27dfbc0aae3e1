"""Revenue by market and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    grouping,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.lines import (
    calendar_day,
    all_not_null,
    month_index,
    month_start,
)
from tillroll.functions.money import ratio, round_money, rounded_mean, rounded_sum
from tillroll.schema import PERIOD_COLUMNS
from tillroll.storage.scratch import checkpoint

_DIMENSIONS = ("country", *PERIOD_COLUMNS)
GRAINS = {
    "all": (),
    "year": ("invoice_year",),
    "month": PERIOD_COLUMNS,
    "country": ("country",),
    "country_year": ("country", "invoice_year"),
    "country_month": _DIMENSIONS,
}


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Compute revenue and exact distinct invoice and customer counts at each of the ``GRAINS``.

    Lines are pre-aggregated per invoice. Revenue, invoices and customers are then rolled up
    separately, each from its own distinct rows, so a row is expanded at most once per grain.
    """
    invoices = sales.groupBy(*_DIMENSIONS, "invoice_no", "customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    grain_mask = array(*[grouping(name) == 0 for name in _DIMENSIONS]).alias("used")

    def roll_up(key: str, *measures: Column) -> DataFrame:
        by_key = invoices.groupBy(*_DIMENSIONS, key).agg(
            F.sum("revenue").alias("revenue")
        )
        # Both rollups sum revenue, which lets them reuse one shuffle of the lines.
        total = rounded_sum("revenue").alias("total_revenue")
        return by_key.groupingSets(list(GRAINS.values()), *_DIMENSIONS).agg(
            grain_mask, total, *measures
        )

    has_null_invoice = F.max(col("invoice_no").isNull().cast("int"))
    by_invoice = roll_up(
        "invoice_no",
        (count_distinct("invoice_no") + has_null_invoice).alias("invoices"),
    )
    by_customer = roll_up(
        "customer_id", count_distinct("customer_id").alias("customers")
    )
    cube = (
        by_invoice.unionByName(by_customer, allowMissingColumns=True)
        .groupBy(*_DIMENSIONS, "used")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("total_revenue", "invoices", "customers")
            ]
        )
    )
    labels = [
        when(col("used") == lit([name in grain_columns for name in _DIMENSIONS]), grain)
        for grain, grain_columns in GRAINS.items()
    ]
    return cube.select(
        coalesce(*labels).alias("grain"),
        *_DIMENSIONS,
        "total_revenue",
        "invoices",
        "customers"
    )


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with its 7-day moving average and month-to-date total."""
    daily = checkpoint(
        sales.filter(all_not_null("invoice_date"))
        .groupBy(calendar_day().alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    date_spine = daily.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    ).select(
        "first",
        explode(sequence(lit(0), datediff("last", "first"))).alias("days_before"),
    )
    # Each day's revenue contributes to the 7-day windows ending on that day and the next six.
    rolling_totals = (
        daily.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("sale_day"))
        .agg(
            F.sum(when(col("age") == 0, col("revenue"))).alias("on_day"),
            F.sum("revenue").alias("in_week"),
        )
    )
    mtd_window = Window.partitionBy(trunc("sale_day", "month")).orderBy("sale_day")
    day_revenue, revenue_7d = (coalesce(name, lit(0)) for name in ("on_day", "in_week"))
    return (
        date_spine.withColumn("sale_day", date_add("first", "days_before"))
        .join(rolling_totals, "sale_day", "left")
        .select(
            "sale_day",
            round_money(day_revenue).alias("revenue"),
            rounded_mean(revenue_7d, least(col("days_before") + 1, lit(7))).alias(
                "mean_7d"
            ),
            round_money(F.sum(day_revenue).over(mtd_window)).alias("month_to_date"),
        )
    )


def country_month_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per country, its share of the month, and MoM and YoY ratios."""
    monthly = (
        sales.filter(all_not_null("invoice_date"))
        .groupBy("country", month_start().alias("month_start"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue = col("revenue")
    window = Window.partitionBy("country").orderBy(month_index("month_start"))

    def growth_ratio(months_ago: int) -> Column:
        return ratio(
            revenue, F.sum(revenue).over(window.rangeBetween(-months_ago, -months_ago))
        )

    return monthly.select(
        "country",
        "month_start",
        round_money(revenue).alias("total_revenue"),
        ratio(revenue, F.sum(revenue).over(Window.partitionBy("month_start"))).alias(
            "month_share"
        ),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def yoy_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change, starting a year after the first sale.

    Products sold in both periods contribute ``volume_effect``, at the prior year's mean price, and
    the rest of their change is ``price_effect``. Other products count toward ``new_products`` or
    ``lost_products``. The four components reconcile ``revenue_before`` to ``revenue`` exactly.
    Sales with a null stock code count as one product.
    """
    product_months = (
        sales.filter(all_not_null("invoice_date"))
        .groupBy("stock_code", month_start().alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
        .withColumn("age", explode(lit([0, 12])))
        .groupBy("stock_code", add_months("month", "age").alias("month_start"))
        .agg(
            *[
                F.sum(when(col("age") == months_ago, col(name))).alias(name + suffix)
                for months_ago, suffix in [(0, ""), (12, "_before")]
                for name in ("units", "revenue")
            ]
        )
    )
    current_revenue = col("revenue")
    prior_revenue = col("revenue_before")
    revenue_at_prior_price = rounded_mean(
        prior_revenue * col("units"), col("units_before")
    )
    monthly = product_months.groupBy("month_start").agg(
        F.sum(prior_revenue).alias("revenue_before"),
        sum_or_zero(revenue_at_prior_price - prior_revenue).alias("volume_effect"),
        sum_or_zero(current_revenue - revenue_at_prior_price).alias("price_effect"),
        sum_or_zero(when(prior_revenue.isNull(), current_revenue)).alias(
            "new_products"
        ),
        sum_or_zero(when(current_revenue.isNull(), -prior_revenue)).alias(
            "lost_products"
        ),
        F.sum(current_revenue).alias("revenue"),
    )
    sales_month = when(all_not_null("revenue"), col("month_start"))
    return fill_missing_months(
        monthly, add_months(F.min(sales_month), 12), F.max(sales_month)
    )


def fill_missing_months(monthly: DataFrame, start: Column, end: Column) -> DataFrame:
    """Reindex by ``month_start`` between the aggregates ``start`` and ``end``, filling with 0."""
    monthly = checkpoint(monthly)
    month_range = when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))
    date_spine = monthly.agg(month_range.alias("span")).select(
        explode("span").alias("month_start")
    )
    return date_spine.join(monthly, "month_start", "left").fillna(0)
