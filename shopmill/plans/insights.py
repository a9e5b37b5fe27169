"""Analytics jobs beyond the standard reports: sales, customers, stock, baskets and sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmill.change import Change
from shopmill.operators import (
    baskets,
    billing,
    customers,
    orders,
    sales,
    sketches,
    stock,
)
from shopmill.plans import AS_OF
from shopmill.schema import MONEY_SUM_TYPE
from shopmill.sources.store import open_store, open_output_store, read_shop

REVENUE_SUMMARY = "revenue_summary"
_SUMMARY_SOURCE_TABLES = ("order_lines", "products", "categories")


def build_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``sales_fact``, a denormalized table of all order lines partitioned by month.

    A rerun rewrites all partitions as a new version.
    """
    fact = sales.sales_fact(read_shop(spark, data_dir))
    with open_output_store(spark, out_dir).transaction("build_sales_fact") as txn:
        # Rebalance to write each small partition as one file and split large ones across tasks.
        txn.replace(
            "sales_fact", fact.hint("rebalance", "order_month"), ["order_month"]
        )
    return txn["sales_fact"].select(fact.columns)


def refresh_category_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cancel stale orders, delete cancelled lines and incrementally update the revenue summary.

    ``revenue_summary`` is fully rebuilt only if it is missing or other jobs have made it stale.
    Orders, lines and summary are updated in one commit, so reruns are idempotent. Returns each
    category's revenue before and after.
    """
    store = open_store(spark, data_dir, out_dir)
    if store.current.marks.get(REVENUE_SUMMARY) != store.current.folders(
        *_SUMMARY_SOURCE_TABLES
    ):
        with store.transaction("summarise revenue") as txn:
            txn.replace(REVENUE_SUMMARY, sales.revenue_summary(txn))
            txn.marks[REVENUE_SUMMARY] = txn.folders(*_SUMMARY_SOURCE_TABLES)
    previous_summary = store.current[REVENUE_SUMMARY]
    with store.transaction("refresh_category_revenue") as txn:
        txn.apply(orders.cancel_stale_orders(txn, as_of))
        deletion = orders.delete_cancelled_lines(txn)
        summary = sales.subtract_from_summary(previous_summary, deletion.report, txn)
        txn.apply(Change(replace={**deletion.replace, REVENUE_SUMMARY: summary}))
        txn.marks[REVENUE_SUMMARY] = txn.folders(*_SUMMARY_SOURCE_TABLES)
    return (
        previous_summary.select("category_id", col("revenue").alias("revenue_before"))
        .join(store.current[REVENUE_SUMMARY], "category_id")
        .select(
            "category_id",
            "revenue_before",
            (col("revenue_before") - col("revenue"))
            .cast(MONEY_SUM_TYPE)
            .alias("revenue_removed"),
            col("revenue").alias("revenue_after"),
            col("line_count").alias("lines_after"),
        )
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total, lines, payment and status are inconsistent."""
    return billing.reconcile_orders(read_shop(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month and category, with subtotals for each and a grand total."""
    return sales.monthly_category_revenue(read_shop(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products from best to worst seller, with their cumulative revenue share."""
    return sales.product_revenue_share(read_shop(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile of each user: orders, spend, VIP flag and favourite category."""
    return customers.customer_summary(read_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each monthly cohort who place orders in subsequent months."""
    return customers.cohort_retention(read_shop(spark, data_dir))


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each product's days of stock cover, based on its sales rate over the last 100 days."""
    return stock.cast_stock_to_int(stock.stock_cover(read_shop(spark, data_dir), as_of))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each manually counted stock level."""
    shop = read_shop(spark, data_dir)
    return stock.stock_history(shop, shop["stock_edits"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(read_shop(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by high-lift pairs."""
    return baskets.product_families(read_shop(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers in each category, per month and overall."""
    return sketches.approx_distinct_buyers(read_shop(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total quantiles per status, as a guide for the VIP threshold."""
    return sketches.approx_order_total_quantiles(read_shop(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of order lines, with estimated line counts."""
    return sketches.approx_best_sellers(read_shop(spark, data_dir))
