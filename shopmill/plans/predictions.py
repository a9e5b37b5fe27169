"""ML jobs that train on part of the shop's history and predict the holdout for evaluation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmill.models import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from shopmill.plans import AS_OF
from shopmill.sources.store import read_shop


def predict_product_category(
    spark: SparkSession, data_dir: str, test_every: int = 5
) -> DataFrame:
    """Predict each product's category from its name.

    Products whose ID is a multiple of ``test_every`` are held out of training to measure accuracy.
    """
    is_holdout = col("product_id") % test_every == 0
    return categories.predict_categories(
        read_shop(spark, data_dir)["products"], is_holdout
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the cancellation probability and the actual outcome of each recent order."""
    return cancellations.score_orders(read_shop(spark, data_dir), train_before)


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_shop(spark, data_dir), as_of, seed=seed)


def recommend_products(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Return the top ten recommendations per customer, excluding products already purchased."""
    return recommendations.recommend_products(read_shop(spark, data_dir), train_before)


def forecast_category_orders(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast daily orders per category for four weeks from ``start``, alongside the actuals."""
    return forecast.forecast_category_orders(read_shop(spark, data_dir), start)
