"""Order totals and payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, greatest, lit, zeroifnull

from shopmill.change import Change, require_no_violations
from shopmill.functions.draws import RowRandom
from shopmill.functions.money import money_or_zero, money_sum
from shopmill.operators.conform import project_to_schema
from shopmill.operators.joins import distinct_keys, flag_matches
from shopmill.operators.ordering import with_new_keys
from shopmill.schema import (
    AMOUNT_TYPE,
    CANCELLED,
    CARD,
    DELIVERED,
    ORDERS,
    PAID,
    PAYMENTS,
    PAYPAL,
    PENDING,
    SHIPPED,
    Shop,
)
from shopmill.sources.scratch import materialize


def with_lines_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count`` and ``lines_total``, both zero for orders with no lines."""
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("subtotal").alias("lines_total")
    )
    return orders.join(line_totals, "order_id", "left").withColumns(
        {
            "line_count": zeroifnull("line_count"),
            "lines_total": money_or_zero("lines_total"),
        }
    )


def recompute_order_totals(shop: Shop) -> Change:
    """Set each order's total to the sum of its line subtotals.

    Raises ``ChangeRefused`` if a sum overflows the column type. The report has
    ``order_id, old_total, total``.
    """
    orders = materialize(
        with_lines_total(shop["shop_orders"], shop["order_lines"])
        .withColumns(
            {
                "old_total": col("total"),
                "total": col("lines_total").try_cast(AMOUNT_TYPE),
            }
        )
        .select(*ORDERS.columns, "old_total")
    )
    overflowed_orders = orders.filter(col("total").isNull()).select("order_id")
    require_no_violations(overflowed_orders, "a new total does not fit its column")
    return Change(
        replace={"shop_orders": orders.select(ORDERS.columns)},
        report=orders.select("order_id", "old_total", "total"),
        updated=orders.filter(~col("total").eqNullSafe(col("old_total"))),
    )


def backfill_payments(shop: Shop, as_of: datetime, method: str = PAYPAL) -> Change:
    """Add a full payment for each unpaid order with a positive total; report the new payments."""
    unpaid_orders = _payable_orders(shop["shop_orders"]).join(
        _paid_order_ids(shop), "order_id", "left_anti"
    )
    payments = _build_payments(unpaid_orders, shop, method, as_of)
    return Change(append={"payments": payments}, report=payments)


def settle_orders(shop: Shop, as_of: datetime) -> Change:
    """Recompute all totals and then backfill payments, in a single change set.

    The report has ``order_id, old_total, total`` and any new ``payment_id, method, amount``.
    """
    totals_change = recompute_order_totals(shop)
    payments_change = backfill_payments(totals_change.applied_to(shop), as_of)
    new_payments = payments_change.report.select(
        "order_id", "payment_id", "method", "amount"
    )
    return Change(
        replace=totals_change.replace,
        append=payments_change.append,
        report=totals_change.report.join(new_payments, "order_id", "left"),
    )


def pay_pending_orders(
    shop: Shop, as_of: datetime, seed: int = 0, limit: int | None = None
) -> Change:
    """Add a card payment with a transaction reference for pending orders with a positive total.

    Orders stay pending. An order that already has a payment is skipped as a ``conflict``.
    ``limit`` caps the number of orders processed, lowest ``order_id`` first. The report has each
    order's ``outcome`` and new payment.
    """
    pending = _payable_orders(shop["shop_orders"].filter(col("status") == PENDING))
    if limit is not None:
        pending = pending.orderBy("order_id").limit(limit)
    pending = materialize(
        flag_matches(pending, _paid_order_ids(shop), "order_id", "conflict")
    )
    transaction_id = RowRandom(seed, "order_id").hex_digits(f"payment {as_of}", 32)
    payments = _build_payments(
        pending.filter(~col("conflict")), shop, CARD, as_of
    ).withColumn("external_ref", concat(lit("TXN-"), transaction_id))
    conflicts = pending.filter("conflict").select(
        "order_id", lit("conflict").alias("outcome")
    )
    paid = payments.withColumn("outcome", lit("paid"))
    return Change(
        append={"payments": payments},
        report=conflicts.unionByName(paid, allowMissingColumns=True),
    )


def reconcile_orders(shop: Shop) -> DataFrame:
    """Return orders whose total, lines, payments and status disagree, with a flag per mismatch."""
    payment_totals = (
        shop["payments"].groupBy("order_id").agg(money_sum("amount").alias("paid"))
    )
    total = col("total")
    paid = col("paid")
    status = col("status")
    mismatch_flags = {
        "total_differs": ~total.eqNullSafe(col("lines_total")),
        "amount_differs": paid.isNotNull() & ~total.eqNullSafe(paid),
        "payment_missing": paid.isNull()
        & status.isin(PAID, SHIPPED, DELIVERED).eqNullSafe(True),
        "payment_unexpected": paid.isNotNull()
        & status.isin(PENDING, CANCELLED).eqNullSafe(True),
    }
    return (
        with_lines_total(shop["shop_orders"], shop["order_lines"])
        .join(payment_totals, "order_id", "left")
        .select("order_id", "status", "total", "lines_total", "paid")
        .withColumns(mismatch_flags)
        .filter(greatest(*mismatch_flags))
    )


def _payable_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("total") > 0).select(
        "order_id", col("total").alias("amount")
    )


def _paid_order_ids(shop: Shop) -> DataFrame:
    return distinct_keys(shop["payments"], "order_id")


def _build_payments(
    amounts_due: DataFrame, shop: Shop, method: str, as_of: datetime
) -> DataFrame:
    payments = with_new_keys(
        amounts_due.select("order_id", "amount"), ["order_id"], shop, PAYMENTS
    )
    return project_to_schema(
        payments.withColumn("method", lit(method)), PAYMENTS, as_of
    )
