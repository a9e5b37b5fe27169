"""Predict order cancellation risk with logistic regression on features known at order time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from shopmill.functions.times import at, to_day
from shopmill.operators.joins import join_aggregate
from shopmill.schema import CANCELLED, Shop
from shopmill.sources.scratch import materialize

# Smoothing pseudo-counts, in orders. Country rates shrink towards the global rate and user rates
# towards their country's rate, so that small samples have little influence.
_COUNTRY_PRIOR_WEIGHT = 100
_USER_PRIOR_WEIGHT = 15

# Each threshold, in days, adds an indicator feature for accounts younger than it.
_ACCOUNT_AGE_THRESHOLDS = (7, 30, 90)


def score_orders(shop: Shop, train_before: datetime) -> DataFrame:
    """Train on orders before ``train_before`` and return ``order_id, cancelled, risk`` for the rest.

    Orders with a null timestamp or status are excluded.
    """
    orders = (
        shop["shop_orders"]
        .dropna(subset=["ordered_at", "status"])
        .withColumn("cancelled", col("status") == CANCELLED)
    )
    is_train = col("ordered_at") < at(train_before)
    train_df = orders.filter(is_train)
    test_df = orders.filter(~is_train)
    label = col("cancelled").cast("double")
    global_rate = train_df.agg(avg(label)).first()[0] or 0.0
    if not 0 < global_rate < 1:
        return test_df.select("order_id", "cancelled", lit(global_rate).alias("risk"))
    user_history = materialize(_compute_user_history(shop["users"], train_df))
    # Leave-one-out encoding: exclude each training order from its own rates, as at scoring time.
    train_features = train_df.join(user_history, "user_id", "left").select(
        label.alias("label"),
        _build_features(global_rate, own_orders=lit(1), own_cancelled=label),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(train_features)
    test_features = test_df.join(user_history, "user_id", "left").select(
        "order_id",
        "cancelled",
        _build_features(global_rate, own_orders=lit(0), own_cancelled=lit(0)),
    )
    risk = vector_to_array("probability")[1]
    return model.transform(test_features).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def _compute_user_history(users: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each user's registration time with user- and country-level order and cancellation counts."""
    user_counts = train_df.groupBy("user_id").agg(
        count("*").alias("user_orders"), count_if("cancelled").alias("user_cancelled")
    )
    users = users.select("user_id", "registered_at", "country")
    users = materialize(users.join(user_counts, "user_id", "left"))
    country_counts = users.groupBy("country").agg(
        F.sum("user_orders").alias("country_orders"),
        F.sum("user_cancelled").alias("country_cancelled"),
    )
    return join_aggregate(users, country_counts, ["country"], "left").drop("country")


def _build_features(
    global_rate: float, own_orders: Column, own_cancelled: Column
) -> Column:
    def smoothed_rate(group: str, prior_rate: Column, prior_weight: int) -> Column:
        cancelled_count = zeroifnull(col(f"{group}_cancelled") - own_cancelled)
        order_count = zeroifnull(col(f"{group}_orders") - own_orders)
        return (cancelled_count + prior_rate * prior_weight) / (
            order_count + prior_weight
        )

    country_rate = smoothed_rate("country", lit(global_rate), _COUNTRY_PRIOR_WEIGHT)
    user_rate = smoothed_rate("user", country_rate, _USER_PRIOR_WEIGHT)
    log_total = log1p(greatest(col("total").cast("double"), lit(0.0)))
    account_age = datediff(to_day("ordered_at"), to_day("registered_at"))
    features = [
        log_total,
        log_total * log_total,
        col("total").isNull(),
        *((account_age < days).eqNullSafe(True) for days in _ACCOUNT_AGE_THRESHOLDS),
        *(log(rate / (1 - rate)) for rate in (country_rate, user_rate)),
    ]
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")
