"""Generate synthetic rows for individual tables, scaled to the input shop. Nothing is persisted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopmill.operators.generate import PRODUCT_PROFILES, ShopDataGenerator
from shopmill.operators.joins import distinct_keys, union_all
from shopmill.plans import AS_OF
from shopmill.schema import CARD, DELIVERED
from shopmill.sources.store import read_shop


def generate_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Generate as many users as the shop already has, each with an unused email address."""
    shop = read_shop(spark, data_dir)
    return ShopDataGenerator(spark, shop, as_of, seed).users(shop["users"].count())


def generate_categories(
    spark: SparkSession, data_dir: str, seed: int = 0, products_each: int = 10
) -> DataFrame:
    """Generate one category with an unused name for every ``products_each`` existing products."""
    shop = read_shop(spark, data_dir)
    return ShopDataGenerator(spark, shop, AS_OF, seed).categories(
        shop["products"].count() // products_each
    )


def generate_products(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Generate a catalogue per load profile, using the shop's product count and categories."""
    shop = read_shop(spark, data_dir)
    product_count = shop["products"].count()
    generator = ShopDataGenerator(
        spark, {"categories": shop["categories"]}, as_of, seed
    )
    return union_all(
        generator.products(product_count, profile).select(
            lit(profile_name).alias("profile"), "*"
        )
        for profile_name, profile in PRODUCT_PROFILES.items()
    )


def generate_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Generate as many orders as the shop has, delivered to existing users in the last 100 days."""
    shop = read_shop(spark, data_dir)
    order_count = shop["shop_orders"].count()
    return ShopDataGenerator(spark, shop, as_of, seed).orders(
        order_count, DELIVERED, days=100
    )


def generate_order_lines(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate two order lines with distinct products for each order whose total is zero."""
    shop = read_shop(spark, data_dir)
    zero_total_orders = shop["shop_orders"].filter(col("total") == 0)
    return ShopDataGenerator(spark, shop, AS_OF, seed).two_product_lines(
        zero_total_orders
    )


def generate_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate a card payment for the full amount of each unpaid order with a non-null total."""
    shop = read_shop(spark, data_dir)
    paid_order_ids = distinct_keys(shop["payments"], "order_id")
    unpaid_orders = (
        shop["shop_orders"]
        .dropna(subset="total")
        .join(paid_order_ids, "order_id", "left_anti")
    )
    return ShopDataGenerator(spark, shop, as_of).payments(unpaid_orders, CARD)
