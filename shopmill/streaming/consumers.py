"""Consumers that apply each stream's micro-batches to the store. Late data is never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct

from shopmill.change import Change
from shopmill.functions.money import money_or_zero
from shopmill.functions.times import truncate_to_hour, seconds_between
from shopmill.operators import catalogue, stock
from shopmill.operators.conform import (
    ERRORS,
    conform_lines,
    fill_missing_columns,
    is_valid,
    filter_lines_for_table,
)
from shopmill.operators.joins import distinct_keys, union_all
from shopmill.operators.ordering import get_next_key
from shopmill.operators.reports import latest_order, revenue_by_category
from shopmill.schema import ORDERS, STORED_TABLES, Shop, Table
from shopmill.session import run_concurrently
from shopmill.sources.scratch import materialize
from shopmill.sources.store import Transaction
from shopmill.streaming.arrivals import TimePartitionedTable
from shopmill.streaming.inputs import deduplicate_stream
from shopmill.streaming.runner import Consumer

DELIVERY_COUNTS = "delivery_counts"
STAGING_QUARANTINE = "staging_quarantine"
LATEST_ORDERS = "latest_orders"
LATEST_ORDER_CHANGES = "latest_order_changes"
RUNNING_REVENUE = "running_category_revenue"
HOURLY_DEMAND = "hourly_demand"
PAYMENT_MATCHES = "payment_matches"


def staging_table_name(table: Table) -> str:
    return f"staged_{table.name}"


def process_purchases(requests: DataFrame, as_of: datetime | None = None) -> Consumer:
    """Apply deduplicated purchase requests to current stock, updating stock and orders atomically.

    Orders are timestamped with ``as_of``, which defaults to the current time.
    """

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # Reuse the next order id saved by the previous batch unless another job has changed orders.
        saved_folders, next_order_id = txn.marks.get("next order id", (None, None))
        if saved_folders != txn.folders(ORDERS.name):
            next_order_id = get_next_key(txn, ORDERS)
        shop = {
            "users": _filter_by_batch_keys(
                batch_df, txn["users"].select("user_id"), "user_id"
            ),
            "products": _filter_by_batch_keys(batch_df, txn["products"], "product_id"),
        }
        change = stock.apply_purchases(
            shop, batch_df, as_of or datetime.now(), next_order_id
        )
        unchanged_products = txn["products"].join(
            shop["products"], "product_id", "left_anti"
        )
        products = unchanged_products.unionByName(change.replace["products"])
        order_count = change.append[ORDERS.name].count()
        txn.apply(
            Change(
                replace={"products": products} if order_count else {},
                append=change.append,
            )
        )
        txn.marks["next order id"] = [
            txn.folders(ORDERS.name),
            next_order_id + order_count,
        ]

    return Consumer(
        "purchases", deduplicate_stream(requests, "request_id"), apply_batch
    )


def upsert_deliveries(feed: DataFrame, as_of: datetime | None = None) -> Consumer:
    """Upsert deduplicated deliveries into ``products``; log SKU counts in ``delivery_counts``."""

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        upsert = catalogue.upsert_stock(txn, batch_df, as_of or datetime.now())
        appends = {**upsert.append, DELIVERY_COUNTS: upsert.report}
        txn.apply(Change(replace=upsert.replace, append=appends))

    return Consumer("deliveries", deduplicate_stream(feed, "feed_id"), apply_batch)


def stage_load_lines(lines: DataFrame, as_of: datetime | None = None) -> Consumer:
    """Cast and append valid lines to ``staged_<table>``; send the rest to ``staging_quarantine``.

    Key constraints are deferred to the downstream load, since a parent row may arrive later.
    """

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        is_known_table = F.col("table_name").isin(
            *(table.name for table in STORED_TABLES)
        )
        unknown_table_df = batch_df.filter(~is_known_table.eqNullSafe(True))
        staged = {}
        rejected = [unknown_table_df.withColumn(ERRORS, lit("table_name:allowed"))]
        for table in STORED_TABLES:
            conformed_df = conform_lines(filter_lines_for_table(batch_df, table), table)
            valid_df = fill_missing_columns(
                conformed_df.filter(is_valid()), table, as_of or datetime.now()
            )
            lineage_cols = [
                F.col("line.line_id").alias("source_line_id"),
                "line.chunk_id",
            ]
            staged[staging_table_name(table)] = valid_df.select(
                *table.columns, *lineage_cols
            )
            rejected.append(conformed_df.filter(~is_valid()).select("line.*", ERRORS))
        txn.apply(Change(append={**staged, STAGING_QUARANTINE: union_all(rejected)}))

    return Consumer("staging", lines, apply_batch)


def track_latest_orders(orders: DataFrame) -> Consumer:
    """Track each user's order count and latest order with a stateful aggregation.

    Each batch appends only the updated users to ``latest_order_changes``. Use ``latest_orders`` to
    read every user's current row at any time, and ``publish_latest_orders`` to write those rows.
    """
    changed_users = (
        orders.groupBy("user_id")
        .agg(count("*").alias("order_count"), latest_order().alias("newest"))
        .select(
            "user_id",
            "order_count",
            "newest.order_id",
            "newest.ordered_at",
            "newest.total",
        )
    )

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(LATEST_ORDER_CHANGES, batch_df)

    return Consumer(LATEST_ORDERS, changed_users, apply_batch)


def latest_orders(shop: Shop) -> DataFrame:
    """Return the current ``user_id, order_count, order_id, ordered_at, total`` row for each user.

    A user's order count only increases, so the row with the highest count is the latest.
    """
    history_df = union_all(
        shop[name] for name in (LATEST_ORDERS, LATEST_ORDER_CHANGES) if name in shop
    )
    latest_row = max_by(struct(*history_df.columns[1:]), "order_count")
    return (
        history_df.groupBy("user_id")
        .agg(latest_row.alias("newest"))
        .select("user_id", "newest.*")
    )


def publish_latest_orders(shop: Shop) -> Change:
    """Return a change set that compacts the changelog into ``latest_orders``, one row per user."""
    latest_df = latest_orders(shop)
    return Change(
        replace={LATEST_ORDERS: latest_df, LATEST_ORDER_CHANGES: latest_df.limit(0)}
    )


def track_category_revenue(lines: DataFrame) -> Consumer:
    """Incrementally update ``category, line_count, revenue`` in ``running_category_revenue``."""

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = revenue_by_category(batch_df, txn).select(
            "category", "line_count", "revenue"
        )
        _merge_into_totals(txn, RUNNING_REVENUE, delta_df, ["category"])

    return Consumer(RUNNING_REVENUE, lines, apply_batch)


def track_hourly_demand(requests: DataFrame) -> Consumer:
    """Aggregate request count and value by clock hour and category into ``hourly_demand``."""

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        categories = txn["products"].select("product_id", "category_id")
        delta_df = (
            batch_df.dropna(subset="requested_at")
            .groupBy(truncate_to_hour("requested_at").alias("hour_start"), "product_id")
            .agg(
                count("*").alias("request_count"),
                money_or_zero(F.sum("total")).alias("requested_total"),
            )
            .join(
                _filter_by_batch_keys(batch_df, categories, "product_id"),
                "product_id",
                "left",
            )
            .select("hour_start", "category_id", "request_count", "requested_total")
        )
        _merge_into_totals(txn, HOURLY_DEMAND, delta_df, ["hour_start", "category_id"])

    return Consumer(
        HOURLY_DEMAND, deduplicate_stream(requests, "request_id"), apply_batch
    )


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    max_delay: timedelta = timedelta(days=7),
    days_per_folder: int = 1,
) -> Consumer:
    """Append each payment made within ``max_delay`` after its order to ``payment_matches``.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state for
    both streams and would send all payments for an order to one task. Instead, rows are written to
    date-partitioned Parquet and each batch reads only the partitions that could contain a match.
    ``days_per_folder`` is fixed for a store by its first batch.
    """
    ordered_at = F.col("ordered_at")
    paid_at = F.col("paid_at")
    orders = orders.dropna(subset="ordered_at").select(
        "order_id", "ordered_at", "total"
    )
    payments = payments.dropna(subset=["order_id", "paid_at"]).select(
        "payment_id", "order_id", "paid_at", "amount"
    )

    def find_matches(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        return (
            payments_df.join(orders_df, "order_id")
            .filter(paid_at.between(ordered_at, ordered_at + max_delay))
            .select(
                "payment_id",
                "order_id",
                seconds_between(ordered_at, paid_at).alias("wait_seconds"),
                F.col("amount").eqNullSafe(F.col("total")).alias("amount_matches"),
            )
        )

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_orders = batch_df.filter(ordered_at.isNotNull()).select(orders.columns)
        new_payments = batch_df.filter(paid_at.isNotNull()).select(payments.columns)
        batch_id, days = txn.marks.get("arrivals", (0, days_per_folder))
        order_history = TimePartitionedTable(
            f"{txn.root}/_arrivals/orders", "ordered_at", days
        )
        payment_history = TimePartitionedTable(
            f"{txn.root}/_arrivals/payments", "paid_at", days
        )
        matches = [find_matches(new_payments, new_orders)]
        if batch_id:
            history_df = payment_history.between(
                new_payments, new_orders, ordered_at, ordered_at + max_delay, batch_id
            )
            matches.append(find_matches(history_df, new_orders))
            history_df = order_history.between(
                new_orders, new_payments, paid_at - max_delay, paid_at, batch_id
            )
            matches.append(find_matches(new_payments, history_df))
        writes = [
            partial(txn.append, PAYMENT_MATCHES, union_all(matches).distinct()),
            partial(order_history.add, new_orders, batch_id),
            partial(payment_history.add, new_payments, batch_id),
        ]
        run_concurrently(txn.spark, writes)
        txn.marks["arrivals"] = [batch_id + 1, days]

    combined_stream = orders.unionByName(payments, allowMissingColumns=True)
    return Consumer(PAYMENT_MATCHES, combined_stream, apply_batch)


def _filter_by_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose join key appears in the batch.

    An outer join would shuffle the whole table for every batch. A semi join lets Spark broadcast
    the batch's keys instead, if they are small enough.
    """
    return materialize(stored_df.join(distinct_keys(batch_df, key), key, "left_semi"))


def _merge_into_totals(
    txn: Transaction, name: str, delta_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's sums to an aggregate table whose size is independent of the input row count."""
    combined_df = delta_df.unionByName(txn[name]) if name in txn else delta_df
    sums = [
        F.sum(col).cast(data_type).alias(col)
        for col, data_type in delta_df.dtypes
        if col not in keys
    ]
    txn.replace(name, combined_df.groupBy(*keys).agg(*sums))
