"""Stock levels: purchases, manual adjustments, stock history and days of cover."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shopmill.change import Change, update
from shopmill.functions.rules import first_matching_label, build_field_rules
from shopmill.functions.times import at
from shopmill.operators import ordering
from shopmill.operators.conform import project_to_schema
from shopmill.operators.joins import distinct_keys, flag_matches
from shopmill.schema import (
    CANCELLED,
    ORDERS,
    PAID,
    PRODUCTS,
    PURCHASE_REQUESTS,
    STOCK_EDITS,
    Shop,
)
from shopmill.sources.scratch import materialize

PURCHASE_OUTCOMES = "purchase_outcomes"
STOCK_EDIT_VIOLATIONS = "stock_edit_violations"


def cast_stock_to_int(df: DataFrame, *columns: str) -> DataFrame:
    """Cast stock columns to 32-bit integers for job output, even if deliveries widened the type.

    Values that overflow are reported as null; the stored table is unaffected.
    """
    return df.withColumns(
        {name: col(name).try_cast("int") for name in columns or ["stock"]}
    )


def get_pending_requests(shop: Shop, requests: DataFrame) -> DataFrame:
    """Return the requests not yet recorded in ``purchase_outcomes``."""
    if PURCHASE_OUTCOMES not in shop:
        return requests
    return requests.join(shop[PURCHASE_OUTCOMES], "request_id", "left_anti")


def apply_purchases(
    shop: Shop, requests: DataFrame, as_of: datetime, first_order_id: int | None = None
) -> Change:
    """Process requests oldest first. Each decrements stock and adds a paid order, or does neither.

    Every request is for exactly one unit, so sequential processing is equivalent to accepting the
    first ``stock`` valid requests per product. All requests are recorded in ``purchase_outcomes``
    and in the report, with ``outcome``, ``order_id`` and ``stock_after``. Pass the next available
    order ID as ``first_order_id`` to avoid a scan of the orders table.
    """
    oldest_first = [asc_nulls_last("requested_at"), col("request_id")]
    stock = col("stock")
    checked = flag_matches(
        requests.distinct(), shop["users"], "user_id", "known_user"
    ).join(shop["products"].select("product_id", "stock"), "product_id", "left")
    reject_rules = {
        "unknown_user": ~col("known_user"),
        "unknown_product": stock.isNull(),
        "out_of_stock": stock < 1,
    }
    checked = materialize(
        checked.select(
            *PURCHASE_REQUESTS.columns,
            stock,
            first_matching_label(reject_rules).alias("outcome"),
        )
    )
    is_eligible = isnull("outcome")
    queue_position = col("turn")
    queue = ordering.with_running_totals(
        checked.filter(is_eligible),
        oldest_first,
        {"turn": lit(1)},
        group_by=["product_id"],
    )
    outcome_cols = {
        "outcome": first_matching_label(
            {"out_of_stock": queue_position > stock}, otherwise="accepted"
        ),
        "stock_after": when(queue_position <= stock, stock - queue_position),
    }
    processed = materialize(queue.withColumns(outcome_cols))
    is_accepted = col("outcome") == "accepted"
    start = (
        ordering.get_next_key(shop, ORDERS)
        if first_order_id is None
        else first_order_id
    )
    accepted = ordering.with_row_numbers(
        processed.filter(is_accepted), oldest_first, "order_id", start
    )
    outcomes = accepted.drop("stock")
    for rejected in (processed.filter(~is_accepted), checked.filter(~is_eligible)):
        outcomes = outcomes.unionByName(
            rejected.drop("stock"), allowMissingColumns=True
        )
    stock_type = shop["products"].schema["stock"].dataType
    remaining = accepted.groupBy("product_id").agg(
        F.min("stock_after").cast(stock_type).alias("left")
    )
    products = shop["products"].join(remaining, "product_id", "left")
    products = products.withColumn("stock", coalesce("left", stock)).select(
        PRODUCTS.columns
    )
    orders = project_to_schema(accepted.withColumn("status", lit(PAID)), ORDERS, as_of)
    return Change(
        replace={"products": products},
        append={"shop_orders": orders, PURCHASE_OUTCOMES: outcomes},
        report=outcomes,
    )


def set_stock(shop: Shop, edits: DataFrame) -> Change:
    """Set each product's stock from its latest edit. The caller must validate the change."""
    latest_edits = edits.groupBy("product_id").agg(
        max_by("new_stock", "edit_id").alias("new_stock"), lit(True).alias("edited")
    )
    products = shop["products"].join(latest_edits, "product_id", "left")
    return update(PRODUCTS, products, "stock", col("new_stock"), col("edited"))


def apply_stock_transactions(shop: Shop, edits: DataFrame) -> Change:
    """Apply stock edit transactions in order, rolling back any that contain an invalid edit.

    Invalid edits are appended to ``stock_edit_violations``. The report has ``product_id, old_stock,
    stock, last_txn_id, undone_edits``.
    """
    violations = _edit_violations(shop, edits)
    committed_edit = when(~col("undone"), struct("txn_id", "edit_id", "new_stock"))
    edit_summary = materialize(
        _flag_rolled_back(edits, violations)
        .groupBy("product_id")
        .agg(
            F.max(committed_edit).alias("last"),
            count_if("undone").alias("undone_edits"),
        )
    )
    products = shop["products"].join(edit_summary, "product_id", "left")
    new_stock = coalesce("last.new_stock", "stock")
    return Change(
        replace={
            "products": products.withColumn("stock", new_stock).select(PRODUCTS.columns)
        },
        append={STOCK_EDIT_VIOLATIONS: violations},
        report=products.select(
            "product_id",
            col("stock").alias("old_stock"),
            new_stock.alias("stock"),
            col("last.txn_id").alias("last_txn_id"),
            zeroifnull("undone_edits").alias("undone_edits"),
        ),
    )


def stock_history(shop: Shop, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stock levels: ``product_id, valid_from, valid_to, stock``.

    Uses only timestamped edits from committed transactions. Consecutive edits with the same stock
    level are merged into one period.
    """
    stock_levels = (
        _flag_rolled_back(edits, _edit_violations(shop, edits))
        .filter(~col("undone") & col("edited_at").isNotNull())
        .groupBy("product_id", col("edited_at").alias("valid_from"))
        .agg(max_by("new_stock", "edit_id").alias("stock"))
        .join(shop["products"], "product_id", "left_semi")
    )
    group_keys = ["product_id"]
    sorted_levels = ordering.sort_into_ranges(stock_levels, [*group_keys, "valid_from"])
    changes = materialize(
        ordering.with_previous(
            sorted_levels, group_keys, "stock", "stock_before"
        ).filter(~col("stock").eqNullSafe(col("stock_before")))
    )
    periods = ordering.with_next(changes, group_keys, "valid_from", "valid_to")
    return periods.select("product_id", "valid_from", "valid_to", "stock")


def stock_cover(shop: Shop, as_of: datetime, days: int = 100) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the last ``days`` days."""
    ordered_at = col("ordered_at")
    units = zeroifnull("units")
    recent_orders = shop["shop_orders"].filter(
        (ordered_at >= at(as_of - timedelta(days=days)))
        & (ordered_at < at(as_of))
        & ~col("status").eqNullSafe(CANCELLED)
    )
    units_by_product = (
        shop["order_lines"]
        .join(recent_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    cover_days = when(units > 0, col("stock").cast("double") * days / units)
    return (
        shop["products"]
        .join(units_by_product, "product_id", "left")
        .select(
            "product_id",
            "stock",
            units.alias("units_sold"),
            cover_days.alias("days_of_cover"),
        )
    )


def _edit_violations(shop: Shop, edits: DataFrame) -> DataFrame:
    """Return invalid edits with the violated ``rule``, ignoring no-op edits to unknown products."""
    new_stock = col("new_stock")
    violated_rule = first_matching_label(
        build_field_rules(new_stock, new_stock, STOCK_EDITS.field("new_stock"))
    )
    return (
        edits.withColumn("rule", violated_rule)
        .filter(col("rule").isNotNull())
        .join(shop["products"], "product_id", "left_semi")
        .select(*edits.columns, "rule")
    )


def _flag_rolled_back(edits: DataFrame, violations: DataFrame) -> DataFrame:
    rolled_back_txns = materialize(distinct_keys(violations, "txn_id"))
    return flag_matches(edits, rolled_back_txns, "txn_id", "undone")
