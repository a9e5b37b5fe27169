"""Revenue analytics: the sales fact table, rollups, rankings and an incremental summary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    grouping,
    grouping_id,
    lit,
    pmod,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shopmill.functions.money import money_or_zero, money_sum
from shopmill.functions.rules import first_matching_label
from shopmill.functions.times import truncate_to_month
from shopmill.operators.joins import join_aggregate
from shopmill.operators.ordering import with_running_totals
from shopmill.operators.reports import category_names, revenue_by_category
from shopmill.schema import CANCELLED, MONEY_SUM_TYPE, Shop
from shopmill.sources.scratch import materialize

# Indexed by the grouping_id() of a cube over month and category.
_GROUPING_LEVELS = ["month_category", "month", "category", "all"]

# Target task size when aggregating by order, which holds up to one group per line in memory.
_LINES_PER_TASK = 250_000


def sales_fact(shop: Shop) -> DataFrame:
    """Return every order line enriched with month, status, country and category, where available.

    ``broken_link`` names the first unresolved reference among order, user, product and category.
    """
    match_flag = lit(True)
    users = shop["users"].select("user_id", "country", match_flag.alias("has_user"))
    orders = (
        shop["shop_orders"]
        # Months have low cardinality, so they compress far better in the shuffle than timestamps.
        .select(
            "order_id",
            "user_id",
            truncate_to_month("ordered_at").alias("order_month"),
            "status",
        )
        .join(users, "user_id", "left")
        .withColumn("order_lacks_user", col("has_user").isNull())
    )
    products = _product_categories(shop).withColumn("has_product", match_flag)
    missing_ref_checks = {
        "order": col("order_lacks_user").isNull(),
        "user": col("order_lacks_user"),
        "product": col("has_product").isNull(),
        "category": col("category").isNull(),
    }
    return (
        shop["order_lines"]
        .join(products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(
            *("line_id", "order_id", "product_id", "subtotal"),
            *("order_month", "status", "country", "category"),
            first_matching_label(missing_ref_checks).alias("broken_link"),
        )
    )


def monthly_category_revenue(shop: Shop) -> DataFrame:
    """Aggregate revenue, units and orders by month and category, with subtotals and a grand total.

    Cancelled orders are excluded. An order has one month but can span categories, so it is flagged
    in only one of them. All four levels then roll up from the finest grain with no distinct count.
    """
    orders = (
        shop["shop_orders"]
        .filter(~col("status").eqNullSafe(CANCELLED))
        .select("order_id", truncate_to_month("ordered_at").alias("order_month"))
    )
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    month_category_totals = (
        _sales_by_order_and_category(shop)
        .join(orders, "order_id")
        .withColumn("is_first", is_first)
        .groupBy("order_month", "category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            count("*").alias("orders_with_category"),
            count_if("is_first").alias("orders_marked"),
        )
    )
    order_count = when(grouping("category") == 1, F.sum("orders_marked")).otherwise(
        F.sum("orders_with_category")
    )
    return (
        month_category_totals.cube("order_month", "category")
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("group_level"),
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            order_count.alias("order_count"),
        )
        .select(
            "group_level", "order_month", "category", "revenue", "units", "order_count"
        )
    )


def product_revenue_share(shop: Shop) -> DataFrame:
    """Rank all products by revenue, overall and per category, with the cumulative revenue share."""
    revenues = (
        shop["order_lines"]
        .groupBy("product_id")
        .agg(F.sum("subtotal").alias("revenue"))
    )
    products = materialize(
        shop["products"]
        .join(revenues, "product_id", "left")
        .select("product_id", "category_id", money_or_zero("revenue").alias("revenue"))
    )
    total_revenue = products.agg(F.sum("revenue")).first()[0] or 0
    ranked = with_running_totals(
        products,
        [desc("revenue"), "product_id"],
        {"overall_rank": lit(1), "running_revenue": col("revenue")},
    )
    keys = ["category_id", "revenue"]
    ties = (
        products.dropna(subset="category_id")
        .groupBy(*keys)
        .agg(count("*").alias("tied"))
    )
    category_ranks = with_running_totals(
        ties, [desc("revenue")], {"reached": col("tied")}, group_by=["category_id"]
    ).select(*keys, (col("reached") - col("tied") + 1).alias("category_rank"))
    running_sum = col("running_revenue").cast(MONEY_SUM_TYPE)
    return join_aggregate(ranked, category_ranks, keys, "left").select(
        "product_id",
        "revenue",
        "overall_rank",
        running_sum.alias("running_revenue"),
        try_divide(running_sum.cast("double"), lit(float(total_revenue))).alias(
            "running_share"
        ),
        "category_rank",
    )


def revenue_summary(shop: Shop) -> DataFrame:
    """Aggregate all order lines into ``category_id, line_count, revenue``."""
    summary = revenue_by_category(shop["order_lines"], shop)
    return summary.select("category_id", "line_count", "revenue")


def subtract_from_summary(
    summary: DataFrame, deleted_lines: DataFrame, shop: Shop
) -> DataFrame:
    """Subtract deleted lines from a ``revenue_summary`` without rescanning the remaining lines.

    A category whose lines are all deleted is kept with zero totals.
    """
    deleted_totals = revenue_by_category(deleted_lines, shop).select(
        "category_id",
        col("line_count").alias("lost_lines"),
        col("revenue").alias("lost"),
    )
    return summary.join(deleted_totals, "category_id", "left").select(
        "category_id",
        (col("line_count") - zeroifnull("lost_lines")).alias("line_count"),
        (col("revenue") - money_or_zero("lost")).cast(MONEY_SUM_TYPE).alias("revenue"),
    )


def _sales_by_order_and_category(shop: Shop) -> DataFrame:
    """Return ``order_id, category, revenue, units`` in bounded-size partitions keyed by order.

    Spark would size the partitions by compressed bytes, which greatly underestimates the memory the
    aggregation needs. A salted pre-aggregation spreads very large orders across all tasks.
    """
    lines = shop["order_lines"]
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(lines.count() / _LINES_PER_TASK))
    # Adjacent line IDs share a salt, so most small orders are not split.
    salt = pmod(xxhash64(shiftright("line_id", 10)), lit(num_partitions))
    return (
        lines.withColumn("piece", salt)
        .join(_product_categories(shop), "product_id", "left")
        .repartition(num_partitions, "order_id", "piece")
        .groupBy("order_id", "piece", "category")
        .agg(F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units"))
        .repartition(num_partitions, "order_id")
        .groupBy("order_id", "category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )


def _product_categories(shop: Shop) -> DataFrame:
    products = shop["products"].join(category_names(shop), "category_id", "left")
    return products.select("product_id", "category")
