"""Standard reports on sales, customers and the product catalogue."""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number, struct

from shopmill.functions.money import mean_exceeds, money_sum
from shopmill.functions.rules import first_matching_label
from shopmill.functions.times import day_number, weekday_name
from shopmill.operators.joins import distinct_keys, join_aggregate
from shopmill.schema import DELIVERED, PAID, Shop

# Default thresholds and filter values for the standard reports.
REVENUE_THRESHOLD = 5000
VIP_MEAN_TOTAL = 500
SPENDING_STATUSES = (PAID, DELIVERED)
WEBMAIL_DOMAINS = ("gmail.com", "hotmail.com")


def category_names(shop: Shop) -> DataFrame:
    """Return the ``category_id, category`` lookup table."""
    return shop["categories"].select("category_id", col("name").alias("category"))


def sales_detail(
    shop: Shop, status: str = DELIVERED, limit: int | None = None
) -> DataFrame:
    """Return the lines of orders in ``status``, joined to customer, product and category.

    Lines missing any of these are dropped. ``limit`` returns only the first lines, as a preview.
    """
    customers = shop["users"].select("user_id", col("name").alias("customer"))
    orders = (
        shop["shop_orders"].filter(col("status") == status).join(customers, "user_id")
    )
    products = (
        shop["products"]
        .select("product_id", "category_id", col("name").alias("product"))
        .join(category_names(shop), "category_id")
    )
    detail = (
        shop["order_lines"]
        .join(orders, "order_id")
        .join(products, "product_id")
        .select("line_id", "order_id", "customer", "product", "category", "subtotal")
    )
    return (
        detail if limit is None else detail.orderBy("order_id", "line_id").limit(limit)
    )


def products_above_category_avg(shop: Shop) -> DataFrame:
    """Return products priced strictly above the exact mean price of their category."""
    products = shop["products"].filter(col("category_id").isNotNull())
    category_totals = products.groupBy("category_id").agg(
        F.sum("price").alias("price_sum"), count("price").alias("price_count")
    )
    return (
        join_aggregate(products, category_totals, ["category_id"])
        .filter(col("price") * col("price_count") > col("price_sum"))
        .select("product_id", "name", "price", "category_id")
    )


def revenue_by_category(lines: DataFrame, shop: Shop) -> DataFrame:
    """Aggregate lines into ``category_id, category, line_count, revenue`` per existing category.

    Lines are pre-aggregated by product so that best sellers do not skew the join.
    """
    return (
        lines.groupBy("product_id")
        .agg(count("*").alias("line_count"), F.sum("subtotal").alias("revenue"))
        .join(shop["products"].select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
        .join(category_names(shop), "category_id")
    )


def category_revenue(
    shop: Shop, min_revenue: Decimal | int = REVENUE_THRESHOLD
) -> DataFrame:
    """Return category names whose revenue across all order statuses exceeds ``min_revenue``."""
    return (
        revenue_by_category(shop["order_lines"], shop)
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
        .filter(col("revenue") > min_revenue)
    )


def latest_order() -> Column:
    """Return the group's latest order as a struct.

    A null ``ordered_at`` counts as latest, and ties are broken by the highest ``order_id``.
    """
    is_undated = col("ordered_at").isNull().alias("undated")
    return F.max(struct(is_undated, "ordered_at", "order_id", "total"))


def latest_order_per_user(shop: Shop) -> DataFrame:
    """Return the latest order for each user. Orders with a null ``user_id`` form one group."""
    return (
        shop["shop_orders"]
        .groupBy("user_id")
        .agg(latest_order().alias("newest"))
        .select("user_id", "newest.order_id", "newest.ordered_at", "newest.total")
    )


def users_without_orders(shop: Shop) -> DataFrame:
    """Return the IDs of users who have no orders."""
    buyers = distinct_keys(shop["shop_orders"], "user_id")
    return shop["users"].select("user_id").join(buyers, "user_id", "left_anti")


def vip_customers(
    shop: Shop,
    statuses: Sequence[str] = SPENDING_STATUSES,
    min_mean: Decimal | int = VIP_MEAN_TOTAL,
) -> DataFrame:
    """Return users whose orders in ``statuses`` have a mean total strictly above ``min_mean``."""
    return (
        shop["shop_orders"]
        .filter(col("status").isin(*statuses))
        .groupBy("user_id")
        .agg(
            (F.sum("total").cast("double") / count("total")).alias("avg_ticket"),
            mean_exceeds("total", min_mean).alias("is_vip"),
        )
        .filter("is_vip")
        .join(shop["users"], "user_id")
        .select("user_id", "name", "avg_ticket")
    )


def price_tiers(
    shop: Shop, low: Decimal | int = 50, high: Decimal | int = 200
) -> DataFrame:
    """Classify each product as Budget (below ``low``), Standard (up to ``high``) or Premium."""
    price = col("price")
    tier = first_matching_label(
        {"Budget": price < low, "Standard": price <= high}, otherwise="Premium"
    )
    return shop["products"].select("product_id", "name", "price", tier.alias("tier"))


def orders_by_weekday(shop: Shop) -> DataFrame:
    """Count orders per weekday, sorted with Sunday first and null dates last."""
    return (
        shop["shop_orders"]
        .groupBy(day_number("ordered_at").alias("day_number"))
        .agg(count("*").alias("order_count"))
        .select(
            "day_number",
            weekday_name(col("day_number")).alias("weekday"),
            "order_count",
        )
        .orderBy(asc_nulls_last("day_number"))
    )


def users_by_email_domain(
    shop: Shop, domains: Sequence[str] = WEBMAIL_DOMAINS
) -> DataFrame:
    """Return users whose full email domain is in ``domains`` (ASCII case-insensitive)."""
    if not domains:
        raise ValueError("name at least one mail domain")
    domain_pattern = "|".join(map(re.escape, domains))
    return (
        shop["users"]
        .filter(col("email").rlike(rf"(?i)@(?:{domain_pattern})\z"))
        .select("user_id", "name", "email")
    )


def top_priced_per_category(shop: Shop, ranks: int = 3) -> DataFrame:
    """Return the most expensive products per category. Ties share a rank and leave gaps after it.

    Ranks distinct prices rather than products, so a large number of ties cannot overload one task.
    """
    products = shop["products"]
    price_window = Window.partitionBy("category_id").orderBy(desc("price"))
    top_prices = (
        products.groupBy("category_id", "price")
        .agg(count("*").alias("tied"))
        .withColumn("place", row_number().over(price_window))
        .filter(col("place") <= ranks)
        .withColumn("price_rank", F.sum("tied").over(price_window) - col("tied") + 1)
        .filter(col("price_rank") <= ranks)
        .join(category_names(shop), "category_id")
    )
    return products.join(top_prices, ["category_id", "price"]).select(
        "product_id", "name", "category", "price", "price_rank"
    )


def stock_lookup(shop: Shop, product_ids: DataFrame) -> DataFrame:
    """Return the stock of each product whose ``product_id`` appears in ``product_ids``."""
    products = shop["products"].select("product_id", "stock")
    return products.join(
        distinct_keys(product_ids, "product_id"), "product_id", "left_semi"
    )
