"""Standard report jobs, run individually or published together as a report pack."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shopmill.change import Change
from shopmill.operators import reports, statistics
from shopmill.operators.joins import union_all
from shopmill.operators.stock import cast_stock_to_int
from shopmill.schema import DELIVERED
from shopmill.session import create_keys_df
from shopmill.sources.store import open_output_store, read_shop

# Email domains that the shop monitors.
WATCHED_DOMAINS = (*reports.WEBMAIL_DOMAINS, "lunamail.example", "solpost.example")

# Report name -> (report function, control total column).
_REPORT_PACK = {
    "sales_detail": (reports.sales_detail, "subtotal"),
    "products_above_category_avg": (reports.products_above_category_avg, "price"),
    "category_revenue": (reports.category_revenue, "revenue"),
    "latest_order_per_user": (reports.latest_order_per_user, "total"),
    "users_without_orders": (reports.users_without_orders, None),
    "vip_customers": (reports.vip_customers, None),
    "price_tiers": (reports.price_tiers, "price"),
    "orders_by_weekday": (reports.orders_by_weekday, None),
    "users_by_email_domain": (
        lambda shop: reports.users_by_email_domain(shop, WATCHED_DOMAINS),
        None,
    ),
    "top_priced_per_category": (reports.top_priced_per_category, "price"),
}


def sales_detail(
    spark: SparkSession, data_dir: str, status: str = DELIVERED
) -> DataFrame:
    """Return the line items of orders with the given status, including customer and category."""
    return reports.sales_detail(read_shop(spark, data_dir), status)


def products_above_category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above their category average."""
    return reports.products_above_category_avg(read_shop(spark, data_dir))


def category_revenue(
    spark: SparkSession,
    data_dir: str,
    min_revenue: Decimal | int = reports.REVENUE_THRESHOLD,
) -> DataFrame:
    """Return categories whose revenue exceeds ``min_revenue``."""
    return reports.category_revenue(read_shop(spark, data_dir), min_revenue)


def latest_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order for each user."""
    return reports.latest_order_per_user(read_shop(spark, data_dir))


def users_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have never placed an order."""
    return reports.users_without_orders(read_shop(spark, data_dir))


def vip_customers(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = reports.SPENDING_STATUSES,
    min_mean: Decimal | int = reports.VIP_MEAN_TOTAL,
) -> DataFrame:
    """Return users whose average order total, over orders in ``statuses``, exceeds ``min_mean``."""
    return reports.vip_customers(read_shop(spark, data_dir), statuses, min_mean)


def price_tiers(
    spark: SparkSession,
    data_dir: str,
    low: Decimal | int = 50,
    high: Decimal | int = 200,
) -> DataFrame:
    """Bucket products into Budget, Standard and Premium tiers using two price thresholds."""
    return reports.price_tiers(read_shop(spark, data_dir), low, high)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by day of week."""
    return reports.orders_by_weekday(read_shop(spark, data_dir))


def users_by_email_domain(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = WATCHED_DOMAINS
) -> DataFrame:
    """Return users whose email domain is in ``domains``."""
    return reports.users_by_email_domain(read_shop(spark, data_dir), domains)


def top_priced_per_category(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return the products in the top ``ranks`` price ranks of each category."""
    return reports.top_priced_per_category(read_shop(spark, data_dir), ranks)


def stock_lookup(
    spark: SparkSession, data_dir: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return stock on hand for ``product_ids``, defaulting to the products in purchase requests."""
    shop = read_shop(spark, data_dir)
    if product_ids:
        requested_products = create_keys_df(spark, "product_id", product_ids)
    else:
        requested_products = shop["purchase_requests"]
    return cast_stock_to_int(reports.stock_lookup(shop, requested_products))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the minimum and maximum key of each stored table."""
    return statistics.table_stats(read_shop(spark, data_dir))


def publish_report_pack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ten standard reports in one commit, all computed from the same snapshot.

    Returns the row count and control total of each report as written.
    """
    shop = read_shop(spark, data_dir)
    change = Change(
        replace={
            name: build_report(shop) for name, (build_report, _) in _REPORT_PACK.items()
        }
    )
    published = open_output_store(spark, out_dir).commit("publish_report_pack", change)
    return union_all(
        published[name].agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            statistics.control_total(column).alias("money_sum"),
        )
        for name, (_, column) in _REPORT_PACK.items()
    )
