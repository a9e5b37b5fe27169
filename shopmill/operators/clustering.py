"""Range-clustered copies of tables, so that data skipping limits a lookup to a few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shopmill.operators.ordering import with_running_totals
from shopmill.schema import ORDER_LINES, ORDERS, PRODUCTS, USERS

# Columns commonly used in lookup filters.
LOOKUP_COLUMNS = (
    (USERS, "email"),
    (PRODUCTS, "category_id"),
    (ORDERS, "user_id"),
    (ORDERS, "ordered_at"),
    (ORDER_LINES, "product_id"),
)


def cluster_by_range(
    df: DataFrame, cluster_column: str, key: str, file_count: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each task writes one range of ``cluster_column``.

    The unique ``key`` breaks ties, which lets a skewed value span several evenly sized files.
    """
    partition_args = [file_count] if file_count else []
    return df.repartitionByRange(
        *partition_args, cluster_column, key
    ).sortWithinPartitions(cluster_column, key)


def layout_stats(df: DataFrame, cluster_column: str) -> DataFrame:
    """Return one row of clustering statistics for a DataFrame read directly from files.

    It has ``row_count, distinct_values, null_values, file_count`` and ``overlapping_pairs``, the
    number of file pairs in which each file's minimum is strictly below the other's maximum.
    """
    value = col(cluster_column)
    file_stats = df.groupBy("_metadata.file_path").agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_values"),
        lit(1).alias("file_count"),
    )
    distinct_values = (
        df.select(value).dropna().distinct().select(lit(1).alias("distinct_values"))
    )
    partial_counts = file_stats.unionByName(distinct_values, True).unionByName(
        _count_file_overlaps(file_stats), True
    )
    metrics = (
        "row_count",
        "distinct_values",
        "null_values",
        "file_count",
        "overlapping_pairs",
    )
    return partial_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def _count_file_overlaps(file_stats: DataFrame) -> DataFrame:
    """Count overlaps with a sweep line: a file overlaps the ranges still open at its minimum."""
    min_value = col("lowest")
    max_value = col("highest")
    open_delta = col("opens")

    def build_event(position: Column, delta: int) -> Column:
        return struct(position.alias("place"), lit(delta).alias("opens"))

    events = when(
        min_value < max_value,
        array(build_event(min_value, 1), build_event(max_value, -1)),
    ).when(min_value == max_value, array(build_event(min_value, 0)))
    # At the same position, range ends sort first, then single-value files, then range starts.
    running_counts = with_running_totals(
        file_stats.select(inline(events)),
        ["place", open_delta],
        {"open_files": open_delta},
    )
    return running_counts.filter(open_delta >= 0).select(
        (col("open_files") - open_delta).alias("overlapping_pairs")
    )
