"""Weekly demand forecasting per product code."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions.aggregates import sum_or_zero
from tillroll.functions.lines import calendar_day, all_not_null
from tillroll.models.linear import fit_linear
from tillroll.storage.scratch import checkpoint

LOOKBACK_WEEKS = (1, 4, 13, 52)


def forecast_demand(
    sales: DataFrame,
    cutoff: date,
    weeks: int = 4,
    outlier_quantile: float = 0.99,
    outlier_factor: float = 5,
) -> DataFrame:
    """Return weekly forecast and actual units from the cutoff on, for each code sold before it.

    Most codes sell too rarely for their own model, so a single regression is shared by all. It is
    trained on three earlier forecast origins: two recent and one a year back. A square-root
    transform dampens bulk orders but underestimates totals, which a fitted scale factor corrects.

    A week is an outlier if it exceeds both the ``outlier_quantile`` of all weeks with sales and
    ``outlier_factor`` times its product's recent mean. For training, outliers are capped at the
    larger of the two thresholds. A quantile of 1 disables capping.
    """
    origins = sorted({0, weeks, 2 * weeks, max(weeks, 52)})
    age, units = col("age"), col("units")
    features = _lookback_features(age, units)
    examples = checkpoint(
        sales.filter(all_not_null("stock_code", "invoice_date"))
        .groupBy(
            "stock_code", floor(datediff(calendar_day(), lit(cutoff)) / 7).alias("week")
        )
        .agg(F.sum("quantity").alias("units"))
        .withColumn("weeks_back", explode(lit(origins)))
        .withColumn("age", -col("week") - col("weeks_back"))
        .groupBy("stock_code", "weeks_back")
        .agg(
            *[feature.alias(name) for name, feature in features.items()],
            array(*[sum_or_zero(when(age == -n, units)) for n in range(weeks)]).alias(
                "next"
            ),
            bool_or(age > 0).alias("has_sold"),
        )
        .filter("has_sold")
    ).select("*", posexplode("next").alias("weeks_ahead", "actual_units"))

    actual = col("actual_units")
    training_data = examples.filter(col("weeks_back") > 0)
    quantile_threshold = (
        training_data.filter(actual > 0)
        .select(percentile_approx(actual, outlier_quantile))
        .first()[0]
    )
    capped_units = least(
        actual, greatest(lit(quantile_threshold), outlier_factor * col("level_13") ** 2)
    )
    raw_forecast = (
        greatest(
            fit_linear(training_data, list(features), sqrt(capped_units)).score(),
            lit(0.0),
        )
        ** 2
    )
    scale = training_data.agg(
        try_divide(F.sum(capped_units), F.sum(raw_forecast))
    ).first()[0]
    # Fall back to the mean of the last four weeks if there is too little history to train on.
    forecast = raw_forecast * scale if scale else col("level_4") ** 2
    return examples.filter(col("weeks_back") == 0).select(
        "stock_code",
        date_add(lit(cutoff), col("weeks_ahead") * 7).alias("week_start"),
        forecast.alias("forecast_units"),
        actual,
    )


def _lookback_features(age: Column, units: Column) -> dict[str, Column]:
    """Build sqrt(mean(units)) and mean(sqrt(units)) per window; the latter favours steady sales."""
    features = {}
    for lookback in LOOKBACK_WEEKS:
        recent_units = when(age.between(1, lookback), units)
        features[f"level_{lookback}"] = sqrt(sum_or_zero(recent_units) / lookback)
        if lookback > 1:
            features[f"steady_{lookback}"] = sum_or_zero(sqrt(recent_units)) / lookback
    return features
