"""Jobs that replay whole shop tables through a streaming consumer and return its output.

A job restarted with the same ``out_dir`` resumes from its checkpoint and also processes any rows
added to its input since the last run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from shopmill.operators.joins import union_all
from shopmill.operators.reports import REVENUE_THRESHOLD
from shopmill.operators.stock import (
    PURCHASE_OUTCOMES,
    get_pending_requests,
    cast_stock_to_int,
)
from shopmill.plans import AS_OF
from shopmill.schema import (
    BULK_LINES,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCT_FEED,
    PURCHASE_REQUESTS,
    STORED_TABLES,
    Table,
)
from shopmill.sources.store import Store, open_store, read_shop
from shopmill.streaming import consumers
from shopmill.streaming.inputs import replay_as_stream

DEFAULT_BATCH_COUNT = 3

# Batches replayed from a whole table span years, so daily partitions would create many small files.
_DAYS_PER_PARTITION = 28


def stream_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Apply streamed purchase requests to stock; return accepted and refused counts per product."""
    store = open_store(spark, data_dir, out_dir)
    requests = get_pending_requests(
        store.current, read_shop(spark, data_dir)[PURCHASE_REQUESTS.name]
    )
    stream = replay_as_stream(store, PURCHASE_REQUESTS, requests, batches)
    consumers.process_purchases(stream, as_of).catch_up(store)
    outcome = col("outcome")
    sales = (
        store.current[PURCHASE_OUTCOMES]
        .filter(outcome.isin("accepted", "out_of_stock"))
        .groupBy("product_id")
        .agg(
            count_if(outcome == "accepted").alias("accepted"),
            count_if(outcome == "out_of_stock").alias("refused"),
        )
        .join(store.current["products"], "product_id")
        .select(
            "product_id",
            (col("stock") + col("accepted")).alias("opening_stock"),
            "accepted",
            "refused",
            col("stock").alias("stock_left"),
        )
    )
    return cast_stock_to_int(sales, "opening_stock", "stock_left")


def stream_stock_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert streamed deliveries into stock; return the stock and delivery count per SKU."""
    store = open_store(spark, data_dir, out_dir)
    feed = _replay_source_table(store, data_dir, PRODUCT_FEED, batches)
    consumers.upsert_deliveries(feed, as_of).catch_up(store)
    return (
        store.current["products"]
        .select("sku", "stock")
        .unionByName(store.current[consumers.DELIVERY_COUNTS], allowMissingColumns=True)
        .groupBy("sku")
        .agg(
            (count_if("is_new") > 0).alias("is_new"),
            F.sum("stock").alias("stock"),
            zeroifnull(F.sum("deliveries")).alias("deliveries"),
        )
    )


def stream_bulk_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Validate streamed load lines; return staged and quarantined counts per table and chunk."""
    store = open_store(spark, data_dir, out_dir)
    lines = _replay_source_table(store, data_dir, BULK_LINES, batches)
    consumers.stage_load_lines(lines, as_of).catch_up(store)
    staged_df = union_all(
        store.current[consumers.staging_table_name(table)].select(
            lit(table.name).alias("table_name"), "chunk_id", lit(True).alias("sound")
        )
        for table in STORED_TABLES
    )
    quarantine_df = store.current[consumers.STAGING_QUARANTINE]
    rejected_df = quarantine_df.select(
        "table_name", "chunk_id", lit(False).alias("sound")
    )
    return (
        staged_df.union(rejected_df)
        .groupBy("table_name", "chunk_id")
        .agg(
            count_if("sound").alias("staged"),
            count_if(~col("sound")).alias("quarantined"),
        )
    )


def stream_latest_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream orders, which may arrive out of order; return each user's count and latest order."""
    store = open_store(spark, data_dir, out_dir)
    consumers.track_latest_orders(
        _replay_source_table(store, data_dir, ORDERS, batches)
    ).catch_up(store)
    change = consumers.publish_latest_orders(store.current)
    return store.commit("publish latest orders", change)[consumers.LATEST_ORDERS]


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Aggregate streamed order lines; return revenue per category, flagging totals above 5,000."""
    store = open_store(spark, data_dir, out_dir)
    lines = _replay_source_table(store, data_dir, ORDER_LINES, batches)
    consumers.track_category_revenue(lines).catch_up(store)
    summary = store.current[consumers.RUNNING_REVENUE]
    return summary.withColumn("above_threshold", col("revenue") > REVENUE_THRESHOLD)


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Aggregate streamed purchase requests; return the demand per hour and category."""
    store = open_store(spark, data_dir, out_dir)
    requests = _replay_source_table(store, data_dir, PURCHASE_REQUESTS, batches)
    consumers.track_hourly_demand(requests).catch_up(store)
    return store.current[consumers.HOURLY_DEMAND]


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Join streamed payments to orders; return the matches with wait time and amount check."""
    store = open_store(spark, data_dir, out_dir)
    orders, payments = (
        _replay_source_table(store, data_dir, table, batches)
        for table in (ORDERS, PAYMENTS)
    )
    consumers.match_payments(
        orders, payments, days_per_folder=_DAYS_PER_PARTITION
    ).catch_up(store)
    return store.current[consumers.PAYMENT_MATCHES]


def _replay_source_table(
    store: Store, data_dir: str, table: Table, batches: int
) -> DataFrame:
    return replay_as_stream(
        store, table, read_shop(store.spark, data_dir)[table.name], batches
    )
