"""Table-level and column-level summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from shopmill.functions.money import money_sum
from shopmill.operators.joins import union_all
from shopmill.schema import MONEY_SUM_TYPE, STORED_TABLES, Shop, Table

# The monetary column of each table, used for control totals.
MONEY_COLUMNS = {
    "products": "price",
    "shop_orders": "total",
    "order_lines": "subtotal",
    "payments": "amount",
}


def control_total(column: str | None) -> Column:
    """Return the sum of a monetary column, or null if no column is given."""
    return money_sum(column) if column else lit(None).cast(MONEY_SUM_TYPE)


def table_stats(
    shop: Shop,
    measures: Sequence[str] = ("row_count", "min_key", "max_key"),
    tables: Sequence[Table] = STORED_TABLES,
) -> DataFrame:
    """Return one row of statistics per table, including empty tables.

    Supported measures are ``row_count``, ``distinct_keys``, ``min_key``, ``max_key`` and
    ``money_sum``.
    """

    def compute_stats(table: Table) -> DataFrame:
        supported_aggs = {
            "row_count": count("*"),
            "distinct_keys": count_distinct(table.key),
            "min_key": F.min(table.key),
            "max_key": F.max(table.key),
            "money_sum": control_total(MONEY_COLUMNS.get(table.name)),
        }
        selected_aggs = [supported_aggs[name].alias(name) for name in measures]
        return shop[table.name].agg(lit(table.name).alias("table_name"), *selected_aggs)

    return union_all(map(compute_stats, tables))


def count_rows_by_table(
    shop: Shop, tables: Sequence[Table] = STORED_TABLES
) -> dict[str, int]:
    """Return row counts by table name, computed in a single job."""
    name_dfs = [
        shop[table.name].select(lit(table.name).alias("table_name")) for table in tables
    ]
    row_counts = dict(union_all(name_dfs).groupBy("table_name").count().collect())
    return {table.name: row_counts.get(table.name, 0) for table in tables}


def column_stats(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table and column with its position, type, row count and null count."""

    def compute_stats(table: Table) -> DataFrame:
        df = shop[table.name]
        column_structs = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_structs).alias("columns")).select(
            lit(table.name).alias("table_name"), inline("columns")
        )

    return union_all(map(compute_stats, tables))
