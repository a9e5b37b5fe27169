"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log

from shopmill.functions.money import money_sum
from shopmill.functions.times import to_day
from shopmill.operators.reports import SPENDING_STATUSES
from shopmill.schema import Shop
from shopmill.session import map_concurrently
from shopmill.sources.scratch import materialize

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def segment_customers(
    shop: Shop, as_of: datetime, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``user_id, recency_days, order_count, spend, segment`` for every paying customer.

    Order count and spend are log-transformed, and all three features are standardized.
    """
    rfm_df = materialize(
        shop["shop_orders"]
        .filter(col("status").isin(*SPENDING_STATUSES) & (col("total") > 0))
        .dropna(subset=["user_id", "ordered_at"])
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of.date()), F.max(to_day("ordered_at"))).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            money_sum("total").alias("spend"),
        )
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))
    raw_features = array(
        col("recency_days").cast("double"), log("order_count"), log("spend")
    )
    features_df = rfm_df.withColumn("measures", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments, seed=seed + seed_offset, maxIter=40, tol=1e-2, solver="row"
        )
        return kmeans.setPredictionCol("segment").fit(features_df)

    models = map_concurrently(rfm_df.sparkSession, fit_kmeans, range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*rfm_df.columns, "segment")
