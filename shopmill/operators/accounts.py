"""Changes to user accounts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopmill.change import Change, update
from shopmill.operators.conform import project_to_schema
from shopmill.operators.inserts import insert_batches, insert_rows
from shopmill.operators.joins import flag_unreferenced
from shopmill.operators.ordering import with_new_keys
from shopmill.schema import INACTIVE_USER_LOG, USERS, Shop


def import_signups(shop: Shop, signups: DataFrame, as_of: datetime) -> Change:
    """Insert valid signups with a new email; quarantine invalid ones in ``rejected_signups``."""
    return insert_rows(shop, USERS, signups, "signup_id", as_of, "rejected_signups")


def load_signup_batches(shop: Shop, signups: DataFrame, as_of: datetime) -> Change:
    """Insert each signup batch atomically; invalid batches go to ``rejected_signup_batches``."""
    return insert_batches(
        shop, USERS, signups, "batch_id", "signup_id", as_of, "rejected_signup_batches"
    )


def log_inactive_users(shop: Shop, as_of: datetime) -> Change:
    """Append an audit log entry for each inactive user, even if they were logged before."""
    inactive_users = shop["users"].filter(~col("is_active")).select("user_id")
    log_entries = with_new_keys(inactive_users, ["user_id"], shop, INACTIVE_USER_LOG)
    return Change(
        append={
            INACTIVE_USER_LOG.name: project_to_schema(
                log_entries, INACTIVE_USER_LOG, as_of
            )
        }
    )


def deactivate_non_buyers(shop: Shop, strict: bool = True) -> Change:
    """Set ``is_active`` to false for users that no order references.

    An order with a null ``user_id`` could belong to any user, so in strict mode it blocks all
    deactivations. The report covers both modes:
    ``user_id, was_active, is_active, is_active_lenient``.
    """
    users, is_conclusive = flag_unreferenced(
        shop["users"], shop["shop_orders"], "user_id"
    )
    unreferenced_strict = col("unreferenced_strict")
    unreferenced_lenient = col("unreferenced")
    report = users.select(
        "user_id",
        col("is_active").alias("was_active"),
        (col("is_active") & ~unreferenced_strict).alias("is_active"),
        (col("is_active") & ~unreferenced_lenient).alias("is_active_lenient"),
    )
    if strict and not is_conclusive:
        return Change(report=report)
    change = update(
        USERS,
        users,
        "is_active",
        lit(False),
        unreferenced_strict if strict else unreferenced_lenient,
    )
    return replace(change, report=report)
