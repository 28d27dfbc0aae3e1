"""Machine learning queries on the invoice lines.

Forecasts are made as of a cutoff within the data's date range and returned alongside the actuals,
so each result also serves as a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.lines import timestamp_ntz_literal
from tillroll.functions.money import cast_decimals_to_double
from tillroll.models import (
    anomalies,
    categories,
    customers,
    demand,
    recommendations,
    segments,
)
from tillroll.models.return_risk import predict_returns
from tillroll.sources.tables import read_lines, read_sales

CUTOFF = date(2024, 10, 1)
# A Monday, so that forecast weeks align with calendar weeks.
DEMAND_CUTOFF = date(2024, 11, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        segments.segment_customers(read_sales(spark, data_dir))
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which customers will make no purchase in the 90 days from the cutoff."""
    return customers.predict_churn(read_sales(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each customer's spend in the 90 days from the cutoff."""
    return cast_decimals_to_double(
        customers.forecast_value(read_sales(spark, data_dir), cutoff)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    history = read_sales(spark, data_dir).filter(
        col("invoice_date") < timestamp_ntz_literal(cutoff)
    )
    return recommendations.recommend(history)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast unit demand per stock code for the four weeks from the cutoff."""
    return demand.forecast_demand(read_sales(spark, data_dir), cutoff)


def return_risk(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict whether each order placed on or after the cutoff will have a return within 30 days."""
    return predict_returns(read_lines(spark, data_dir), cutoff)


def invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's size, prices, products and timing are for its customer."""
    return cast_decimals_to_double(
        anomalies.score_invoices(read_sales(spark, data_dir))
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a category learned from descriptions and baskets."""
    return categories.categorize_products(read_sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by learned product category."""
    sales = read_sales(spark, data_dir)
    return cast_decimals_to_double(
        categories.category_revenue(sales, categories.categorize_products(sales))
    )
