"""Sample the shop into a small development dataset that preserves referential integrity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from shopmill.functions.draws import RowRandom
from shopmill.operators.joins import distinct_keys, union_all
from shopmill.schema import STORED_TABLES, TABLES, Shop

# Writes a DataFrame to the named table and returns the written data.
TableWriter = Callable[[str, DataFrame], DataFrame]


def copy_sample(
    shop: Shop, write: TableWriter, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write sampled users, their orders, lines and payments, and the rows those lines reference."""

    def write_matching(name: str, keys_df: DataFrame, key: str) -> DataFrame:
        return write(
            name,
            shop[name].join(keys_df, key, "left_semi").select(TABLES[name].columns),
        )

    users = write(
        "users",
        shop["users"].filter(RowRandom(seed, "user_id").chance("sample", fraction)),
    )
    orders = write_matching("shop_orders", users, "user_id")
    write_matching("payments", orders, "order_id")
    lines = write_matching("order_lines", orders, "order_id")
    products = write_matching(
        "products", distinct_keys(lines, "product_id"), "product_id"
    )
    write_matching("categories", distinct_keys(products, "category_id"), "category_id")


def find_missing_parents(sample: Shop, shop: Shop) -> DataFrame:
    """Return ``table_name, row_key`` of parents in ``shop`` that ``sample`` references but omits."""
    return union_all(
        distinct_keys(sample[table.name], field.name)
        .join(sample[field.parent], field.name, "left_anti")
        .join(shop[field.parent], field.name, "left_semi")
        .select(
            lit(field.parent).alias("table_name"), F.col(field.name).alias("row_key")
        )
        for table in STORED_TABLES
        for field in table.references
    )


def count_rows_per_user(shop: Shop) -> DataFrame:
    """Return ``user_id, order_count, line_count, payment_count`` for reconciling a copy."""
    orders = shop["shop_orders"].withColumn("order_count", lit(1))
    for name, measure in (("order_lines", "line_count"), ("payments", "payment_count")):
        per_order = shop[name].groupBy("order_id").agg(count("*").alias(measure))
        orders = orders.join(per_order, "order_id", "left")
    measures = ("order_count", "line_count", "payment_count")
    per_user = orders.groupBy("user_id").agg(
        *(F.sum(col).alias(col) for col in measures)
    )
    return (
        shop["users"]
        .join(per_user, "user_id", "left")
        .select("user_id", *(zeroifnull(col).alias(col) for col in measures))
    )
