"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from shopmill.functions.times import truncate_to_month
from shopmill.schema import AMOUNT_TYPE, Shop

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches are pre-merged in this many groups so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def approx_distinct_buyers(shop: Shop) -> DataFrame:
    """Estimate distinct buyers per category and month. Category totals have a null month.

    The totals are the union of the monthly sketches, which avoids a second scan of the lines.
    """
    orders = shop["shop_orders"].filter(
        "user_id IS NOT NULL AND ordered_at IS NOT NULL"
    )
    category = col("category_id")
    month = col("order_month")
    return (
        shop["order_lines"]
        .join(shop["products"].filter(category.isNotNull()), "product_id")
        .join(
            orders.withColumn("order_month", truncate_to_month("ordered_at")),
            "order_id",
        )
        .groupBy(category, month)
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
        .groupingSets([[category, month], [category]], category, month)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def approx_order_total_quantiles(shop: Shop) -> DataFrame:
    """Estimate p50, p90 and p99 of order totals per status, without interpolation."""
    cents = (col("total") * 100).cast("bigint")
    percentiles = percentile_approx(
        cents, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        (col("cents")[index].cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    orders = shop["shop_orders"].filter(col("total").isNotNull())
    # A single task merges all sketches for a status, so build one per core, not per file split.
    sketch_count = max(
        orders.sparkSession.sparkContext.defaultParallelism, _SKETCH_GROUPS
    )
    return (
        orders.coalesce(sketch_count)
        .groupBy("status")
        .agg(count("*").alias("order_count"), percentiles.alias("cents"))
        .select("status", "order_count", *quantile_cols)
    )


def approx_best_sellers(
    shop: Shop, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least ``share`` of all lines, without shuffling a count per product.

    The error in ``line_count`` is at most ``tolerance / 2`` times the number of lines, and no
    product below ``share - tolerance`` is returned.
    """
    # Within a group, a product outside the top k has at most 1/k of the lines, and a top-k count is
    # off by at most 3.5/max_tracked of them. Each error is within a quarter of the tolerance.
    k = math.ceil(4 / tolerance)
    max_tracked = math.ceil(14 / tolerance)
    top_k = call_function("approx_top_k", "product_id", lit(k), lit(max_tracked))
    lines = shop["order_lines"].filter(col("product_id").isNotNull())
    return (
        lines.withColumn("sketch_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(top_k.alias("frequent"))
        .select(inline("frequent"))
        .groupBy(col("item").alias("product_id"))
        .agg(F.sum("count").alias("line_count"))
        .filter(col("line_count") >= (share - tolerance / 2) * lines.count())
    )
