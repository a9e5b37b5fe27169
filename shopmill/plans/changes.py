"""Jobs that each apply one change to the shop and commit it as a single new version."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from shopmill.change import Change, ChangeRefused, require_no_violations
from shopmill.operators import (
    accounts,
    billing,
    catalogue,
    merging,
    orders,
    statistics,
    stock,
    validation,
)
from shopmill.operators.joins import union_all
from shopmill.operators.stock import cast_stock_to_int
from shopmill.plans import AS_OF
from shopmill.schema import STORED_TABLES, TABLES
from shopmill.session import create_keys_df
from shopmill.sources.store import Store, open_store, open_output_store, read_shop


def import_signups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create users from valid signups with a new email and return each signup's outcome."""
    store = open_store(spark, data_dir, out_dir)
    change = accounts.import_signups(store.current, store.current["signups"], as_of)
    store.commit("import_signups", change)
    return change.report.select(
        "signup_id",
        "outcome",
        "user_id",
        "name",
        "email",
        "country",
        "registered_at",
        "is_active",
    )


def load_signup_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load each batch of signups atomically and return each batch's outcome."""
    store = open_store(spark, data_dir, out_dir)
    change = accounts.load_signup_batches(
        store.current, store.current["signups"], as_of
    )
    store.commit("load_signup_batches", change)
    return change.report.withColumnRenamed("first_key", "first_user_id")


def log_inactive_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append an audit entry for every inactive user and return the full log."""
    store = open_store(spark, data_dir, out_dir)
    shop = store.commit(
        "log_inactive_users", accounts.log_inactive_users(store.current, as_of)
    )
    return shop["inactive_user_log"].select("user_id", "reported_at", "log_id")


def merge_duplicate_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate users by case-insensitive email and return order counts before and after."""
    store = open_store(spark, data_dir, out_dir)
    before = store.current
    change = merging.merge_duplicate_users(store.current)
    after = store.commit("merge_duplicate_users", change)
    users = before["users"].join(change.report, "user_id", "left")
    users = users.select(
        "user_id", coalesce("kept_user_id", "user_id").alias("kept_user_id")
    )
    for count_col, shop in (("orders_before", before), ("orders_after", after)):
        order_counts = (
            shop["shop_orders"].groupBy("user_id").agg(count("*").alias(count_col))
        )
        users = users.join(order_counts, "user_id", "left").fillna({count_col: 0})
    return users


def deactivate_non_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = True
) -> DataFrame:
    """Deactivate users without orders and return each active flag before and under both modes."""
    store = open_store(spark, data_dir, out_dir)
    change = accounts.deactivate_non_buyers(store.current, strict)
    store.commit("deactivate_non_buyers", change)
    return change.report


def insert_missing_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert new SKUs from the product feed, skipping existing ones, and return all products."""
    store = open_store(spark, data_dir, out_dir)
    change = catalogue.insert_missing_products(
        store.current, store.current["product_feed"], as_of
    )
    return cast_stock_to_int(
        store.commit("insert_missing_products", change)["products"]
    )


def upsert_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Add the feed's deliveries to stock, inserting new SKUs, and return all products."""
    store = open_store(spark, data_dir, out_dir)
    change = catalogue.upsert_stock(store.current, store.current["product_feed"], as_of)
    return store.commit("upsert_stock", change)["products"]


def reprice_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = "luxury",
    factor: Decimal = Decimal("1.10"),
) -> DataFrame:
    """Scale prices in categories whose description contains ``keyword`` and return all products."""
    store = open_store(spark, data_dir, out_dir)
    change = catalogue.reprice_by_category(store.current, keyword, factor)
    return cast_stock_to_int(store.commit("reprice_by_category", change)["products"])


def restock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    below: int = 5,
    add: int = 50,
) -> DataFrame:
    """Add units to products whose stock is below a threshold and return all products."""
    store = open_store(spark, data_dir, out_dir)
    change = catalogue.restock(store.current, below, add)
    return cast_stock_to_int(store.commit("restock", change)["products"])


def add_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert default and legacy categories whose name is new and return all categories."""
    store = open_store(spark, data_dir, out_dir)
    legacy = store.current["legacy_categories"]
    change = catalogue.add_categories(
        store.current, catalogue.DEFAULT_CATEGORIES, as_of, legacy
    )
    return store.commit("add_categories", change)["categories"]


def delete_empty_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = True
) -> DataFrame:
    """Delete categories without products and return each category's outcome under both modes."""
    store = open_store(spark, data_dir, out_dir)
    change = catalogue.delete_empty_categories(store.current, strict)
    store.commit("delete_empty_categories", change)
    return change.report


def archive_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    strict: bool = True,
    years: int = 2,
) -> DataFrame:
    """Archive old, out-of-stock products and return each one's destination and any blockers."""
    with open_store(spark, data_dir, out_dir).transaction("archive_products") as txn:
        txn.create(TABLES["archived_products"])
        change = catalogue.archive_products(txn, as_of, years, strict)
        txn.apply(change)
    return change.report


def product_change_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write a combined dry run of deliveries, repricing and restocking to ``product_changes``."""
    shop = read_shop(spark, data_dir)
    records = catalogue.preview_catalogue_update(shop, shop["product_feed"], as_of)
    change = Change(replace={"product_changes": records})
    return open_output_store(spark, out_dir).commit("product_change_audit", change)[
        "product_changes"
    ]


def cancel_stale_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    years: int = 1,
) -> DataFrame:
    """Cancel orders that are still pending after ``years`` years and return all orders."""
    store = open_store(spark, data_dir, out_dir)
    change = orders.cancel_stale_orders(store.current, as_of, years)
    return store.commit("cancel_stale_orders", change)["shop_orders"]


def soft_delete_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_ids: Sequence[int] = (),
) -> DataFrame:
    """Cancel the given orders, by default those in ``removal_requests``, and return all orders."""
    store = open_store(spark, data_dir, out_dir)
    if order_ids:
        order_keys = create_keys_df(spark, "order_id", order_ids)
    else:
        order_keys = orders.requested_keys(
            store.current["removal_requests"], orders.CANCEL_KIND
        )
    change = orders.soft_delete_orders(store.current, order_keys)
    return store.commit("soft_delete_orders", change)["shop_orders"]


def apply_removal_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cancel_orders: Sequence[int] = (),
    delete_orders: Sequence[int] = (),
    delete_users: Sequence[int] = (),
    delete_products: Sequence[int] = (),
    delete_categories: Sequence[int] = (),
) -> DataFrame:
    """Apply cancellations and deletions not blocked by other rows and return each one's outcome.

    Request kinds run in parameter order, each on the result of the previous one, and are committed
    in one transaction. If any IDs are given, the request table is not read. Requests that are
    blocked or reference an unknown key are appended to ``refused_removals``.
    """
    explicit_ids = (
        cancel_orders,
        delete_orders,
        delete_users,
        delete_products,
        delete_categories,
    )
    reports = []
    with open_store(spark, data_dir, out_dir).transaction(
        "apply_removal_requests"
    ) as txn:
        for (kind, table), ids in zip(
            orders.REMOVAL_KINDS.items(), explicit_ids, strict=True
        ):
            if any(explicit_ids):
                keys = create_keys_df(spark, table.key, ids)
            else:
                keys = orders.requested_keys(txn["removal_requests"], kind)
            change = orders.carry_out(txn, kind, keys)
            txn.apply(change)
            reports.append(change.report.select(lit(kind).alias("kind"), "*"))
        report = union_all(reports)
        txn.append(
            "refused_removals", report.filter(col("outcome").isin("blocked", "unknown"))
        )
    return report


def delete_cancelled_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the lines of cancelled orders and return the remaining order lines."""
    store = open_store(spark, data_dir, out_dir)
    change = orders.delete_cancelled_lines(store.current)
    return store.commit("delete_cancelled_lines", change)["order_lines"]


def delete_orders_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested unpaid orders and their lines, and return each order's outcome."""
    store = open_store(spark, data_dir, out_dir)
    order_ids = orders.requested_keys(store.current["removal_requests"], "delete_order")
    change = orders.delete_orders_cascade(store.current, order_ids)
    store.commit("delete_orders_cascade", change)
    return change.report


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested deletions that would orphan child rows, with the child row count."""
    shop = read_shop(spark, data_dir)
    return union_all(
        orders.blocked_deletes(
            shop, table, orders.requested_keys(shop["removal_requests"], kind)
        )
        for kind, table in orders.DELETE_KINDS.items()
    )


def truncate_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = ("shop_orders",),
) -> DataFrame:
    """Truncate tables (orders by default), cascading to dependents, and return table statistics."""
    store = open_store(spark, data_dir, out_dir)
    with store.transaction("truncate_tables") as txn:
        txn.truncate(*(TABLES[name] for name in tables))
    return statistics.table_stats(store.current)


def pay_pending_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Charge pending orders by card, at most once, and return each order's outcome and payment."""
    store = open_store(spark, data_dir, out_dir)
    change = billing.pay_pending_orders(store.current, as_of, seed)
    store.commit("pay_pending_orders", change)
    return change.report


def recompute_order_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set each order's total to the sum of its lines and return the old and new totals."""
    store = open_store(spark, data_dir, out_dir)
    change = billing.recompute_order_totals(store.current)
    store.commit("recompute_order_totals", change)
    return change.report


def backfill_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert a payment of the stored total for each order without one and return the new rows."""
    store = open_store(spark, data_dir, out_dir)
    change = billing.backfill_payments(store.current, as_of)
    store.commit("backfill_payments", change)
    return change.report


def settle_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recompute totals and backfill payments in one commit, and return the changes per order."""
    store = open_store(spark, data_dir, out_dir)
    change = billing.settle_orders(store.current, as_of)
    store.commit("settle_orders", change)
    return change.report


def apply_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fulfil purchase requests from stock without overselling and return each request's outcome.

    Requests already processed by an earlier run with the same ``out_dir`` are skipped.
    """
    store = open_store(spark, data_dir, out_dir)
    requests = stock.get_pending_requests(
        store.current, store.current["purchase_requests"]
    )
    change = stock.apply_purchases(store.current, requests, as_of)
    store.commit("apply_purchases", change)
    report = change.report.select(
        "request_id", "total", "outcome", "order_id", "stock_after"
    )
    return cast_stock_to_int(report, "stock_after")


def apply_stock_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Commit the valid stock edit transactions and return each product's old and new stock."""
    store = open_store(spark, data_dir, out_dir)
    change = stock.apply_stock_transactions(store.current, store.current["stock_edits"])
    store.commit("apply_stock_transactions", change)
    return cast_stock_to_int(change.report, "old_stock", "stock")


def apply_stock_count_if_valid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all stock edits as one stock count, committing only if it passes validation.

    Returns the violations that blocked the commit, or an empty DataFrame on success.
    """
    store = open_store(spark, data_dir, out_dir)
    change = stock.set_stock(store.current, store.current["stock_edits"])
    return commit_if_valid(store, "apply_stock_count_if_valid", change)


def commit_if_valid(store: Store, job_name: str, change: Change) -> DataFrame:
    """Stage a change to stored tables, validate it, and commit only if it adds no violations.

    Returns the violations the change would introduce. If there are any, the store is unchanged.
    """
    written_names = {*change.replace, *change.append}
    changed_tables = [table for table in STORED_TABLES if table.name in written_names]
    if not changed_tables:
        raise ValueError(f"{job_name} changes no table that has rules")
    with suppress(ChangeRefused), store.transaction(job_name) as txn:
        txn.apply(change)
        violations = validation.find_new_violations(store.current, txn, changed_tables)
        require_no_violations(violations, "the change breaks a rule")
    return violations
