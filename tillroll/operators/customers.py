"""Reports on customer behaviour over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from tillroll.functions.lines import (
    calendar_day,
    all_not_null,
    month_index,
    month_start,
)
from tillroll.functions.money import ratio, rounded_sum
from tillroll.operators.ordering import with_running_total
from tillroll.operators.trends import fill_missing_months
from tillroll.storage.scratch import checkpoint


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` for each customer with a dated sale.

    Recency is relative to the latest sale across these customers. Frequency is the number of
    distinct invoices.
    """
    customers = checkpoint(
        sales.filter(all_not_null("customer_id", "invoice_date"))
        .groupBy("customer_id")
        .agg(
            unix_date(F.max(calendar_day())).alias("last_day"),
            count_distinct("invoice_no").alias("frequency"),
            rounded_sum("revenue").alias("monetary"),
        )
    )
    latest_day = customers.select(F.max("last_day")).scalar()
    recency = (latest_day - col("last_day")).alias("recency_days")
    return customers.select("customer_id", recency, "frequency", "monetary")


def rfm_scores(sales: DataFrame, n_quantiles: int = 5) -> DataFrame:
    """Add a quantile score for each of the :func:`rfm_measures`.

    Scores start at 1 and reflect the share of customers with a worse value. Exact thresholds are
    computed first, so customers are scored by comparison without another sort or shuffle.
    """
    customers = rfm_measures(sales)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    value_counts = (
        customers.withColumns(measures)
        .unpivot([], list(measures), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative_counts = with_running_total(
        value_counts, ["score"], ["merit"], col("count")
    )
    n_below = col("running") - col("count")
    quantiles = [
        F.min(when(n_below * n_quantiles >= col("total") * i, col("merit")))
        for i in range(1, n_quantiles)
    ]
    thresholds = dict(
        cumulative_counts.groupBy("score").agg(array(*quantiles)).take(len(measures))
    )

    def compute_score(name: str) -> Column:
        conditions = (
            measures[name] >= lit(cutoff)
            for cutoff in thresholds.get(name, [])
            if cutoff is not None
        )
        return sum((condition.cast("int") for condition in conditions), lit(1))

    return customers.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = _monthly_activity(sales).withColumn("cohort_month", first_month)
    offset = month_index("month") - month_index("cohort_month")
    cohorts = activity.groupBy("cohort_month", offset.alias("month_offset")).agg(
        count("*").alias("active_customers"), rounded_sum("revenue").alias("revenue")
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        ratio(col("active_customers"), col("cohort_size")).alias("retention"),
        "revenue",
    )


def customer_movements(sales: DataFrame) -> DataFrame:
    """Report monthly customer counts and revenue by lifecycle status.

    Active customers are ``new``, ``retained`` from the previous month, or ``returning`` after a
    gap. Customers are ``lapsed`` if they bought in the previous month but not in the current one.
    Every month from the first purchase to the last is included, even months without sales.
    """
    by_month = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    prev_active_month = lag(month).over(by_month)
    next_active_month = lead(month).over(by_month)
    movement = (
        when(prev_active_month.isNull(), "new")
        .when(prev_active_month == add_months(month, -1), "retained")
        .otherwise("returning")
    )
    lapse = when(~next_active_month.eqNullSafe(add_months(month, 1)), "lapsed")
    events = (
        _monthly_activity(sales)
        .withColumns({"movement": movement, "lapse": lapse})
        .selectExpr(
            "stack(2, month, movement, revenue, add_months(month, 1), lapse, NULL) "
            "AS (month_start, movement, revenue)"
        )
    )
    conditions = {
        name: col("movement") == name for name in ("new", "retained", "returning")
    }
    monthly_totals = events.groupBy("month_start").agg(
        count("revenue").alias("active_customers"),
        *[
            count_if(condition).alias(f"{name}_customers")
            for name, condition in conditions.items()
        ],
        count_if(col("movement") == "lapsed").alias("lapsed_customers"),
        *[
            rounded_sum(when(condition, col("revenue")).otherwise(0)).alias(
                f"{name}_revenue"
            )
            for name, condition in conditions.items()
        ],
    )
    active_month = when(col("active_customers") > 0, col("month_start"))
    return fill_missing_months(monthly_totals, F.min(active_month), F.max(active_month))


def _monthly_activity(sales: DataFrame) -> DataFrame:
    """Sum revenue by customer and ``month``, limiting each customer to one row per month."""
    return (
        sales.filter(all_not_null("customer_id", "invoice_date"))
        .groupBy("customer_id", month_start().alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
