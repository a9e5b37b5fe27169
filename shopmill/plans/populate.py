"""Populate a store with synthetic data using one of three profiles, each scaled by user count.

- ``small`` appends development data: paid orders with consistent lines, totals and payments.
- ``medium`` appends pre-production data, then completes and settles all orders, existing and new.
- ``large`` overwrites the shop with a production-scale dataset, ingested through the bulk loader.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when, zeroifnull

from shopmill.change import require_no_violations
from shopmill.operators import billing
from shopmill.operators.admission import LOADED
from shopmill.operators.catalogue import add_categories
from shopmill.operators.generate import PRODUCT_PROFILES, ShopDataGenerator
from shopmill.operators.joins import flag_matches
from shopmill.operators.ordering import with_new_keys
from shopmill.operators.statistics import table_stats
from shopmill.operators.validation import require_valid, validate
from shopmill.plans import AS_OF
from shopmill.plans.bulk_load import load_chunks
from shopmill.plans.load_report import LoadReport, report_load
from shopmill.schema import (
    CARD,
    CATEGORIES,
    DELIVERED,
    ORDER_LINES,
    ORDERS,
    PAID,
    STORED_TABLES,
    Shop,
)
from shopmill.session import create_literal_df, map_concurrently, run_concurrently
from shopmill.sources.load_files import read_load_files, write_load_files
from shopmill.sources.scratch import (
    materialize,
    new_output_folder,
    new_scratch_path,
    scratch_scope,
)
from shopmill.sources.store import (
    Transaction,
    Store,
    open_store,
    open_output_store,
    read_shop,
)

log = logging.getLogger(__name__)

DEFAULT_PROFILE = "small"

# Category names used by the small (development) profile.
DEPARTMENTS = (
    "Electronics",
    "Home",
    "Clothing",
    "Sports",
    "Toys",
    "Books",
    "Health",
    "Furniture",
    "Garden",
    "Pets",
)


@dataclass(frozen=True)
class PopulateResult:
    """Result of ``populate``: a load report named after the profile and the added rows by table."""

    report: LoadReport
    added: Shop


def populate(
    store: Store,
    profile: str | None = None,
    users: int | None = None,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> PopulateResult:
    """Populate a store, creating any missing tables. Unknown profiles fall back to ``small``.

    ``users`` scales all tables and defaults to the profile's user count. New rows are validated
    against all constraints before they are committed.
    """
    if profile not in _PROFILES:
        log.warning(
            "unknown load profile %r; running %r instead", profile, DEFAULT_PROFILE
        )
        profile = DEFAULT_PROFILE
    loader, default_users = _PROFILES[profile]
    start_time = time.monotonic()
    with scratch_scope(store.spark):
        added = loader(store, default_users if users is None else users, as_of, seed)
    return PopulateResult(report_load(store, profile, added, start_time), added)


def populate_small_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Double the users with development data; return new orders with line totals and payments."""
    store = open_store(spark, data_dir, out_dir)
    added = populate(store, "small", store.current["users"].count(), as_of, seed).added
    lines_total = col("lines_total").cast(ORDERS.field("total").type)
    return (
        billing.with_lines_total(added["shop_orders"], added["order_lines"])
        .join(added["payments"], "order_id", "left")
        .select(*ORDERS.columns, "line_count", lines_total, "method", "amount")
    )


def populate_medium_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Double the users with pre-production data, then settle and return all orders."""
    store = open_store(spark, data_dir, out_dir)
    added = populate(store, "medium", store.current["users"].count(), as_of, seed).added
    orders = billing.with_lines_total(
        store.current["shop_orders"], store.current["order_lines"]
    )
    orders = flag_matches(orders, added["shop_orders"], "order_id", "is_new")
    orders = flag_matches(orders, added["payments"], "order_id", "payment_added")
    return orders.select(*ORDERS.columns, "is_new", "line_count", "payment_added")


def populate_large_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Regenerate the shop with the same user count; return control totals and violation counts."""
    store = open_output_store(spark, out_dir)
    populate(store, "large", read_shop(spark, data_dir)["users"].count(), as_of, seed)
    violation_counts = (
        validate(store.current)
        .groupBy("table_name")
        .agg(count_distinct("row_key").alias("rows"))
    )
    # Product prices are random, so their sum is not a meaningful control total.
    money_sum = when(col("table_name") != "products", col("money_sum"))
    return (
        table_stats(store.current, ("row_count", "min_key", "max_key", "money_sum"))
        .join(violation_counts, "table_name", "left")
        .withColumns({"money_sum": money_sum, "violations": zeroifnull("rows")})
        .drop("rows")
    )


def populate_by_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    profiles: Sequence[str] = ("small", "medium", "large"),
) -> DataFrame:
    """Populate a new store per profile, scaled to the input's user count; return the row counts."""
    root = out_dir or new_output_folder(spark)
    user_count = read_shop(spark, data_dir)["users"].count()

    def populate_store(index: int) -> tuple:
        store = Store(spark, f"{root}/store_{index}")
        report = populate(store, profiles[index], user_count, as_of).report
        return profiles[index], report.load, *report.rows.values(), report.total_rows

    prefixes = ("user", "category", "product", "order", "line", "payment", "total")
    ddl = "requested string, profile string, " + ", ".join(
        f"{prefix}_rows bigint" for prefix in prefixes
    )
    return create_literal_df(
        spark, map_concurrently(spark, populate_store, range(len(profiles))), ddl
    )


def _append_small_profile(store: Store, users: int, as_of: datetime, seed: int) -> Shop:
    descriptions = {
        name: f"All our {name.lower()} in one place." for name in DEPARTMENTS
    }

    def generate_users_and_orders() -> DataFrame:
        appender.add("users", generator.users(users))
        return materialize(generator.orders(users, PAID))

    def generate_catalogue() -> DataFrame:
        appender.add(
            "categories", add_categories(txn, descriptions, as_of).append["categories"]
        )
        return appender.add(
            "products", generator.products(2 * users, PRODUCT_PROFILES["small"])
        )

    with store.transaction("populate small") as txn:
        appender = _TrackingAppender(txn)
        generator = ShopDataGenerator(store.spark, txn, as_of, seed)
        orders, products = run_concurrently(
            store.spark, [generate_users_and_orders, generate_catalogue]
        )
        lines = appender.add_lines(generator.basket_lines(orders, products))
        orders_with_totals = billing.with_lines_total(orders, lines)
        orders = appender.add(
            "shop_orders", orders_with_totals.withColumn("total", col("lines_total"))
        )
        appender.add("payments", generator.payments(orders, CARD))
        require_valid(store.current, appender.rows)
    return appender.rows


def _append_medium_profile(
    store: Store, users: int, as_of: datetime, seed: int
) -> Shop:
    def generate_users_and_orders() -> None:
        appender.add("users", generator.users(users))
        appender.add(
            "shop_orders", generator.orders(users * 3 // 2, DELIVERED, days=100)
        )

    def generate_catalogue() -> None:
        appender.add("categories", generator.categories(20))
        appender.add(
            "products", generator.products(users * 5 // 2, PRODUCT_PROFILES["medium"])
        )

    with store.transaction("populate medium") as txn:
        appender = _TrackingAppender(txn)
        generator = ShopDataGenerator(store.spark, txn, as_of, seed)
        run_concurrently(store.spark, [generate_users_and_orders, generate_catalogue])
        appender.add_lines(
            generator.two_product_lines(txn["shop_orders"].filter(col("total") == 0))
        )
        settlement = billing.settle_orders(txn, as_of)
        txn.replace("shop_orders", settlement.replace["shop_orders"])
        appender.add("payments", settlement.append["payments"])
        require_valid(store.current, appender.rows)
    return appender.rows


def _overwrite_with_large_profile(
    store: Store, users: int, as_of: datetime, seed: int
) -> Shop:
    def generate_users_and_orders() -> None:
        shop["users"] = generator.users(users)
        shop["shop_orders"] = generator.orders(10 * users, DELIVERED, total=100)

    def generate_catalogue() -> None:
        shop["categories"] = generator.categories(50)
        shop["products"] = generator.products(users, PRODUCT_PROFILES["large"])

    def generate_order_lines() -> None:
        shop["order_lines"] = generator.scattered_lines(5 * users, unit_price=50)

    def generate_payments() -> None:
        orders_to_pay = shop["shop_orders"].filter(col("order_id") <= 5 * users)
        shop["payments"] = generator.payments(orders_to_pay, CARD)

    shop = {}
    # Truncate to midnight because load files store dates without a time component.
    start_of_day = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    generator = ShopDataGenerator(store.spark, shop, start_of_day, seed)
    run_concurrently(store.spark, [generate_users_and_orders, generate_catalogue])
    run_concurrently(store.spark, [generate_order_lines, generate_payments])
    staging_dir = new_scratch_path(store.spark)
    write_load_files(shop, staging_dir)
    lines = read_load_files(store.spark, staging_dir, keyed=True, line_ids=False)
    load_log = load_chunks(
        store, lines, as_of, present=STORED_TABLES if users > 0 else [CATEGORIES]
    )
    require_no_violations(
        load_log.filter(col("outcome") != LOADED), "a generated chunk was rejected"
    )
    return store.current


class _TrackingAppender:
    """Appends rows within a transaction and tracks the written rows by table in ``rows``."""

    def __init__(self, txn: Transaction):
        txn.create(*STORED_TABLES)
        self._draft = txn
        self.rows: dict[str, DataFrame] = {}

    def add(self, table_name: str, df: DataFrame) -> DataFrame:
        self.rows[table_name] = self._draft.append(table_name, df)
        return self.rows[table_name]

    def add_lines(self, lines: DataFrame) -> DataFrame:
        keyed_lines = with_new_keys(
            lines, ["order_id", "line_no"], self._draft, ORDER_LINES
        )
        return self.add(ORDER_LINES.name, keyed_lines)


# Profile name -> (loader, default user count).
_PROFILES: dict[str, tuple[Callable[[Store, int, datetime, int], Shop], int]] = {
    "small": (_append_small_profile, 50),
    "medium": (_append_medium_profile, 2_000),
    "large": (_overwrite_with_large_profile, 100_000),
}
