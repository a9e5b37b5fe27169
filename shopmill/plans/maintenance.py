"""Routine maintenance: twelve sequential steps, each applied to the previous step's output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopmill.change import Change, ChangeRefused
from shopmill.operators import accounts, billing, catalogue, orders
from shopmill.operators.catalogue import DEFAULT_CATEGORIES
from shopmill.operators.statistics import count_rows_by_table
from shopmill.plans import AS_OF
from shopmill.schema import HISTORY_TABLES, STORED_TABLES, Shop
from shopmill.session import create_literal_df
from shopmill.sources.scratch import scratch_scope
from shopmill.sources.store import Transaction, Snapshot, open_store

log = logging.getLogger(__name__)

Step = Callable[[Shop], Change]

_LAST_RUN_KEY = "maintenance"


def build_maintenance_steps(as_of: datetime) -> list[tuple[str, Step]]:
    """Return the steps in execution order, each paired with the table it reports row counts for."""

    def cancel_requested_orders(shop: Shop) -> Change:
        order_ids = orders.requested_keys(shop["removal_requests"], orders.CANCEL_KIND)
        return orders.soft_delete_orders(shop, order_ids)

    return [
        ("inactive_user_log", lambda shop: accounts.log_inactive_users(shop, as_of)),
        (
            "categories",
            lambda shop: catalogue.add_categories(shop, DEFAULT_CATEGORIES, as_of),
        ),
        ("payments", lambda shop: billing.pay_pending_orders(shop, as_of)),
        (
            "products",
            lambda shop: catalogue.upsert_stock(shop, shop["product_feed"], as_of),
        ),
        ("products", catalogue.reprice_by_category),
        ("products", catalogue.restock),
        ("shop_orders", lambda shop: orders.cancel_stale_orders(shop, as_of)),
        ("users", accounts.deactivate_non_buyers),
        ("categories", catalogue.delete_empty_categories),
        ("order_lines", orders.delete_cancelled_lines),
        ("shop_orders", cancel_requested_orders),
        ("products", lambda shop: catalogue.archive_products(shop, as_of)),
    ]


def run_maintenance_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    last_step: int | None = None,
) -> DataFrame:
    """Run maintenance, optionally only up to ``last_step``, and return the rows changed per step.

    Each step commits one store version along with a checkpoint of the completed steps. An
    incomplete run in ``out_dir`` is resumed with its original ``as_of``, and repeating a completed
    run is a no-op. A rejected step changes nothing; later steps still run.
    """
    store = open_store(spark, data_dir, out_dir)
    as_of, completed = _get_run_to_resume(store.current, as_of)
    existing_tables = [
        table
        for table in (*STORED_TABLES, *HISTORY_TABLES)
        if table.name in store.current
    ]
    row_counts = count_rows_by_table(store.current, existing_tables)
    for table, step in build_maintenance_steps(as_of)[len(completed) : last_step]:
        step_number = len(completed) + 1
        with scratch_scope(spark), store.transaction(
            f"maintenance step {step_number}"
        ) as txn:
            txn.create(*HISTORY_TABLES)
            rows_updated = _try_apply_step(txn, step, step_number)
            # No step both inserts and deletes rows in its reported table, so the net change is exact.
            rows_before, row_counts[table] = (
                row_counts.get(table, 0),
                txn[table].count(),
            )
            completed.append(
                [
                    step_number,
                    table,
                    rows_updated + abs(row_counts[table] - rows_before),
                    row_counts[table],
                ]
            )
            txn.marks[_LAST_RUN_KEY] = {
                "as_of": as_of.isoformat(),
                "done": list(completed),
            }
    ddl = "step int, table_name string, rows_changed bigint, rows_after bigint"
    return create_literal_df(spark, completed, ddl)


def _get_run_to_resume(snapshot: Snapshot, as_of: datetime) -> tuple[datetime, list]:
    """Return the ``as_of`` and the completed step records of the run to resume or start."""
    if _LAST_RUN_KEY in snapshot.marks:
        last_run = snapshot.marks[_LAST_RUN_KEY]
        last_as_of = datetime.fromisoformat(last_run["as_of"])
        completed = list(last_run["done"])
        if last_as_of == as_of or len(completed) < len(
            build_maintenance_steps(last_as_of)
        ):
            log.info(
                "the maintenance as of %s has %d finished steps",
                last_as_of,
                len(completed),
            )
            return last_as_of, completed
    return as_of, []


def _try_apply_step(txn: Transaction, step: Step, step_number: int) -> int:
    """Apply a step and return the number of existing rows it updated, or 0 if it is rejected."""
    try:
        change = step(txn)
    except ChangeRefused as exc:
        log.warning("maintenance step %d was refused: %s", step_number, exc)
        return 0
    txn.apply(change)
    return 0 if change.updated is None else change.updated.count()
