"""Jobs for table setup and layout: store initialization, ID assignment, clustering and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from shopmill.change import Change, require_no_violations
from shopmill.operators import sampling
from shopmill.operators.clustering import LOOKUP_COLUMNS, cluster_by_range, layout_stats
from shopmill.operators.joins import union_all
from shopmill.operators.ordering import with_row_numbers
from shopmill.operators.statistics import column_stats
from shopmill.schema import HISTORY_TABLES, STORED_TABLES
from shopmill.session import map_concurrently
from shopmill.sources.store import Snapshot, Store, open_output_store, read_shop


def initialize_store(store: Store, source: Snapshot | None = None) -> None:
    """Create missing tables and populate them from ``source``, leaving existing ones unchanged.

    Job state tables in the source, such as the processed purchase requests, are copied too.
    """
    missing_tables = [
        table
        for table in (*STORED_TABLES, *HISTORY_TABLES)
        if table.name not in store.current
    ]
    source_names = source.lasting_tables() if source else []
    tables_to_copy = {
        name: source[name] for name in source_names if name not in store.current
    }
    if missing_tables or tables_to_copy:
        with store.transaction("start the store") as txn:
            # Append first so that copied tables keep their source schema, such as 64-bit stock.
            txn.apply(Change(append=tables_to_copy))
            txn.create(*missing_tables)


def init_shop_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a store from the shop, reopen and reinitialize it, and return its column stats."""
    shop = read_shop(spark, data_dir)
    store = open_output_store(spark, out_dir)
    initialize_store(store, shop)
    reopened_store = Store(spark, store.root)
    initialize_store(reopened_store, shop)
    return column_stats(reopened_store.current, (*STORED_TABLES, *HISTORY_TABLES))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive order IDs starting at 1, ordered by ``ordered_at``."""
    orders = read_shop(spark, data_dir)["shop_orders"].select("order_id", "ordered_at")
    numbered = with_row_numbers(
        orders, [asc_nulls_last("ordered_at"), "order_id"], "new_id"
    )
    return numbered.select("order_id", "new_id")


def write_clustered(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Write a clustered copy ``<table>_by_<column>`` per lookup column and return layout stats.

    Without ``file_count``, Spark sizes the files.
    """
    shop = read_shop(spark, data_dir)
    lookups = {
        f"{table.name}_by_{column}": (table, column) for table, column in LOOKUP_COLUMNS
    }
    clustered_dfs = {
        name: cluster_by_range(shop[table.name], column, table.key, file_count)
        for name, (table, column) in lookups.items()
    }
    snapshot = open_output_store(spark, out_dir).commit(
        "write_clustered", Change(replace=clustered_dfs)
    )

    def get_layout_stats(name: str) -> DataFrame:
        table, column = lookups[name]
        labels = [lit(table.name).alias("table_name"), lit(column).alias("sort_column")]
        return layout_stats(snapshot[name], column).select(*labels, "*")

    return union_all(map_concurrently(spark, get_layout_stats, lookups))


def sample_shop_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a development dataset with a sample of the users and return row counts per user."""
    shop = read_shop(spark, data_dir)
    with open_output_store(spark, out_dir).transaction("sample_shop_subset") as sample:
        sampling.copy_sample(shop, sample.replace, fraction, seed)
        require_no_violations(
            sampling.find_missing_parents(sample, shop), "the sample lacks a parent"
        )
    return sampling.count_rows_per_user(sample)
