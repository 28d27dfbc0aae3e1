"""Customer churn prediction and spend forecasting.

Both models are trained on historical snapshots: features are computed as of several earlier dates
and labelled with the customer's activity in the following days. The model is then applied to the
snapshot at the cutoff, so no data on or after the cutoff can leak into the predictions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.lines import calendar_day, all_not_null
from tillroll.functions.money import round_money
from tillroll.models.linear import LinearModel, fit_linear, fit_logistic
from tillroll.storage.scratch import checkpoint

HORIZON_DAYS = 90
FEATURES = (
    "silence",
    "tenure",
    "buying_days",
    "recent_days",
    "days_last_year",
    "spend",
    "usual_spend",
    "overdue",
)


def predict_churn(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's probability of no purchase in ``horizon`` days, and the outcome."""
    snapshots = build_feature_snapshots(sales, cutoff, horizon)
    model = _fit_churn_model(snapshots.filter("is_past"))
    return snapshots.filter(~col("is_past")).select(
        "customer_id",
        model.probability().alias("churn_probability"),
        _churned().alias("churned"),
    )


def forecast_value(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's predicted and actual spend over the next ``horizon`` days.

    Predicted spend is the purchase probability times the spend conditional on a purchase. The
    latter is fitted on a log scale so that the largest accounts do not dominate, and is
    back-transformed with Duan's smearing factor.
    """
    snapshots = build_feature_snapshots(sales, cutoff, horizon)
    training_data = snapshots.filter("is_past")
    buyers = training_data.filter(~_churned())
    log_spend = log("next_spend")
    spend_model = fit_linear(buyers, FEATURES, log_spend)
    smearing_factor = (
        buyers.agg(avg(exp(log_spend - spend_model.score()))).first()[0] or 0.0
    )
    expected_spend = (
        (1 - _fit_churn_model(training_data).probability())
        * exp(spend_model.score())
        * smearing_factor
    )
    return snapshots.filter(~col("is_past")).select(
        "customer_id",
        expected_spend.alias("predicted_spend"),
        round_money("next_spend").alias("actual_spend"),
    )


def build_feature_snapshots(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Compute ``FEATURES`` and ``next_spend`` per customer as of the cutoff and earlier dates.

    The earlier dates are one and two horizons back and, to capture seasonality, one year back.
    """
    days_back = sorted({0, horizon, 2 * horizon, max(horizon, 365)})
    age, revenue = col("age"), col("revenue")
    daily_revenue = (
        sales.filter(all_not_null("customer_id", "invoice_date"))
        .groupBy("customer_id", calendar_day().alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("days_back", explode(lit(days_back)))
        .withColumn("age", datediff(lit(cutoff), "day") - col("days_back"))
        .filter(age > -horizon)
    )
    is_before_snapshot = age > 0
    recency = F.min(when(is_before_snapshot, age))
    frequency = count_if(is_before_snapshot)
    features = {
        "silence": log1p(recency),
        "tenure": log1p(F.max(age)),
        "buying_days": log(frequency),
        "recent_days": log1p(count_if(age.between(1, horizon))),
        "days_last_year": log1p(count_if(age.between(1, 365))),
        "spend": log1p(F.sum(when(is_before_snapshot, revenue))),
        "usual_spend": avg(when(is_before_snapshot, log1p(revenue))),
        # Expected number of purchases since the last one, at the customer's historical rate.
        "overdue": log1p(try_divide(recency * frequency, F.max(age) + 30)),
    }
    return checkpoint(
        daily_revenue.groupBy("customer_id", "days_back")
        .agg(
            *[features[name].alias(name) for name in FEATURES],
            sum_or_zero(when(~is_before_snapshot, revenue)).alias("next_spend"),
            (col("days_back") > 0).alias("is_past"),
        )
        .filter(all_not_null("silence"))
    )


def _churned() -> Column:
    return col("next_spend") == 0


def _fit_churn_model(training_data: DataFrame) -> LinearModel:
    return fit_logistic(training_data, FEATURES, _churned())
