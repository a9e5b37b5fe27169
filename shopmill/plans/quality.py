"""Data quality jobs that report violations without modifying the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmill.operators import checks, validation
from shopmill.operators.joins import union_all
from shopmill.schema import (
    PAYMENTS,
    PRODUCT_FEED,
    PRODUCTS,
    PURCHASE_REQUESTS,
    SIGNUPS,
    STOCK_EDITS,
    STORED_TABLES,
    USERS,
)
from shopmill.sources.load_files import read_load_lines
from shopmill.sources.scratch import scratch_scope
from shopmill.sources.store import open_output_store, read_shop

# Maps each unique column to the tables across which its values must be unique.
_UNIQUE_COLUMN_TABLES = {
    "email": (USERS, SIGNUPS),
    "sku": (PRODUCTS, PRODUCT_FEED),
    "order_id": (PAYMENTS,),
}


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in signups, the product feed and stock edits."""
    return checks.check_required(
        read_shop(spark, data_dir), (SIGNUPS, PRODUCT_FEED, STOCK_EDITS)
    )


def check_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find oversized signup and product feed values that would be rejected, truncated or rounded."""
    return checks.check_column_limits(
        read_shop(spark, data_dir), (SIGNUPS, PRODUCT_FEED)
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming prices, stock levels and quantities that violate a lower bound."""
    return checks.check_ranges(
        read_shop(spark, data_dir), (*STORED_TABLES, PRODUCT_FEED, STOCK_EDITS)
    )


def check_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid order statuses and payment methods in stored tables and raw load lines."""
    shop = read_shop(spark, data_dir)
    line_violations = checks.check_allowed_in_lines(shop["bulk_lines"])
    return checks.check_allowed(shop, STORED_TABLES).unionByName(line_violations)


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed email addresses in users and signups."""
    return checks.check_email(read_shop(spark, data_dir), (USERS, SIGNUPS)).drop(
        "column_name"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, SKUs and payment order IDs that would be duplicates after a plain append."""
    shop = read_shop(spark, data_dir)
    return union_all(
        checks.check_unique(shop, *constraint)
        for constraint in _UNIQUE_COLUMN_TABLES.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming rows that reference a missing user, category, product or order."""
    tables = (*STORED_TABLES, PRODUCT_FEED, PURCHASE_REQUESTS, STOCK_EDITS)
    return checks.check_references(read_shop(spark, data_dir), tables)


def validate_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all row and key constraint violations in the stored tables; empty if there are none."""
    return validation.validate(read_shop(spark, data_dir))


def validate_bulk_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keyed: bool = False
) -> DataFrame:
    """Dry-run a bulk load and write all violations to ``load_violations``."""
    store = open_output_store(spark, out_dir)
    with scratch_scope(spark), store.transaction("validate_bulk_text") as txn:
        violations = validation.validate_lines(read_load_lines(spark, data_dir, keyed))
        txn.replace("load_violations", violations)
    return store.current["load_violations"]
