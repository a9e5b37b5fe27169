"""Customer summary and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    months_between,
    row_number,
    when,
    zeroifnull,
)

from shopmill.functions.money import mean_exceeds, money_or_zero
from shopmill.functions.times import truncate_to_month
from shopmill.operators.reports import SPENDING_STATUSES, VIP_MEAN_TOTAL
from shopmill.schema import CANCELLED, Shop


def customer_summary(shop: Shop) -> DataFrame:
    """Return each user's order count, last order time, spend, VIP flag and favourite category.

    Spend, the VIP flag and the favourite category consider only paid and delivered orders.
    """
    counts_as_spend = col("status").isin(*SPENDING_STATUSES)
    spend_amount = when(counts_as_spend, col("total"))
    order_stats = (
        shop["shop_orders"]
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.sum(spend_amount).alias("spend"),
            mean_exceeds(spend_amount, VIP_MEAN_TOTAL).alias("is_vip"),
        )
    )
    revenue_window = Window.partitionBy("user_id").orderBy(
        desc("revenue"), "category_id"
    )
    favourite_categories = (
        shop["order_lines"]
        .join(shop["products"].dropna(subset="category_id"), "product_id")
        .join(shop["shop_orders"].filter(counts_as_spend), "order_id")
        .groupBy("user_id", "category_id")
        .agg(F.sum("subtotal").alias("revenue"))
        .withColumn("place", row_number().over(revenue_window))
        .filter(col("place") == 1)
    )
    return (
        shop["users"]
        .join(order_stats, "user_id", "left")
        .join(favourite_categories, "user_id", "left")
        .select(
            "user_id",
            zeroifnull("order_count").alias("order_count"),
            "last_ordered_at",
            money_or_zero("spend").alias("spend"),
            col("is_vip").eqNullSafe(True).alias("is_vip"),
            col("category_id").alias("favourite_category_id"),
        )
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Return the share of each monthly registration cohort that orders 0, 1, 2... months later."""
    user_cohorts = shop["users"].select(
        "user_id", truncate_to_month("registered_at").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since = F.round(months_between("order_month", "cohort_month")).cast("int")
    return (
        shop["shop_orders"]
        .filter(~col("status").eqNullSafe(CANCELLED))
        .select("user_id", truncate_to_month("ordered_at").alias("order_month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("order_month") >= col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("buyers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "buyers",
            "cohort_size",
            (col("buyers") / col("cohort_size")).alias("retention"),
        )
    )
