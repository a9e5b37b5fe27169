"""Scalable row numbers, running totals and lag/lead values.

A window function processes each window partition in a single task. To avoid that bottleneck, rows
are range-partitioned into evenly sized ranges, which can split large groups. Each range is
processed independently and then adjusted by a single value carried over from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
    zeroifnull,
)

from shopmill.operators.joins import join_aggregate
from shopmill.schema import ARCHIVED_PRODUCTS, PRODUCTS, Shop, Table
from shopmill.sources.scratch import materialize

_RANGE = "sort_range"
_OFFSET = "sort_offset"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_OFFSET_MASK = (1 << 33) - 1


def sort_into_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's range ID and offset within the range.

    Spark resamples the range boundaries in every job, so the result is materialized to fix them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    offset = monotonically_increasing_id().bitwiseAND(_OFFSET_MASK)
    return materialize(
        sorted_df.withColumns({_RANGE: spark_partition_id(), _OFFSET: offset})
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. Deterministic if ``order_by`` has no ties."""
    ranged = sort_into_ranges(df, order_by)
    prior_count = _range_prefix_sums(ranged, {name: lit(1)})[name]
    return ranged.withColumn(name, prior_count + F.col(_OFFSET) + start).drop(
        _RANGE, _OFFSET
    )


def get_next_key(shop: Shop, table: Table) -> int:
    """Return the table's next key, or 1 if it is empty. Archived product keys are not reused."""
    names = [table.name, ARCHIVED_PRODUCTS.name] if table is PRODUCTS else [table.name]
    max_keys = [
        shop[name].agg(F.max(table.key)).first()[0] for name in names if name in shop
    ]
    return max((key for key in max_keys if key is not None), default=0) + 1


def with_new_keys(
    df: DataFrame, order_by: Sequence[Column | str], shop: Shop, table: Table
) -> DataFrame:
    """Assign sequential keys in the given order, starting from the table's next key."""
    return with_row_numbers(df, order_by, table.key, get_next_key(shop, table))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each non-null expression in ``totals``.

    With ``group_by``, the sums restart in each group.
    """
    ranged = sort_into_ranges(df, [*group_by, *order_by])
    keys = [_RANGE, *group_by]
    if group_by:
        prior_ranges = _cross_range_window(group_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = {
            f"carried_{name}": F.sum(F.sum(value)).over(prior_ranges)
            for name, value in totals.items()
        }
        ranged = _with_values_from_other_ranges(ranged, keys, carryover)
        prefix = {name: zeroifnull(f"carried_{name}") for name in totals}
    else:
        prefix = _range_prefix_sums(ranged, totals)
    window = (
        Window.partitionBy(*keys)
        .orderBy(_OFFSET)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.sum(col).over(window) + prefix[name]).alias(name)
        for name, col in totals.items()
    ]
    return ranged.select(*df.columns, *sums)


def with_previous(
    ranged: DataFrame, group_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group lag of a non-null column to the output of ``sort_into_ranges``."""
    return _with_adjacent_value(ranged, group_by, column, name, lag, max_by)


def with_next(
    ranged: DataFrame, group_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group lead of a non-null column to the output of ``sort_into_ranges``."""
    return _with_adjacent_value(ranged, group_by, column, name, lead, min_by)


def with_position_in_group(
    ranged: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Add each row's position in its group to the output of ``sort_into_ranges``, in one pass.

    ``position`` is zero-based, ``is_last`` flags the group's last row, and ``previous`` is the
    preceding row's value of ``column``, which must be non-null.
    """
    keys = [_RANGE, *group_by]
    range_window = _cross_range_window(group_by)
    prior_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    cross_range_cols = {
        "position": F.sum(count("*")).over(prior_ranges),
        "next_range": lead(_RANGE).over(range_window),
        "previous": lag(max_by(column, _OFFSET)).over(range_window),
    }
    local_window = Window.partitionBy(*keys).orderBy(_OFFSET)
    output_cols = {
        "position": zeroifnull("position") + row_number().over(local_window) - 1,
        "is_last": lead(column).over(local_window).isNull()
        & F.col("next_range").isNull(),
        "previous": coalesce(lag(column).over(local_window), "previous"),
    }
    joined_df = _with_values_from_other_ranges(ranged, keys, cross_range_cols)
    return joined_df.withColumns(output_cols).drop(_RANGE, _OFFSET, "next_range")


def _with_adjacent_value(
    ranged: DataFrame,
    group_by: Sequence[str],
    column: str,
    name: str,
    shift_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> DataFrame:
    keys = [_RANGE, *group_by]
    boundary_value = shift_fn(boundary_agg(column, _OFFSET)).over(
        _cross_range_window(group_by)
    )
    local_value = shift_fn(column).over(Window.partitionBy(*keys).orderBy(_OFFSET))
    joined_df = _with_values_from_other_ranges(ranged, keys, {name: boundary_value})
    return joined_df.withColumn(name, coalesce(local_value, name))


def _cross_range_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy(_RANGE)


def _with_values_from_other_ranges(
    ranged: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    # Only groups that span a range boundary have these values, and at most one group spans each
    # boundary, so the broadcast has at most two rows per shuffle partition.
    boundary_df = ranged.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggs.items())
    )
    boundary_df = boundary_df.dropna(how="all", subset=list(aggs))
    return join_aggregate(ranged, broadcast(boundary_df), keys, "left")


def _range_prefix_sums(
    ranged: DataFrame, totals: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression per total for its sum over all ranges before the current row's range."""
    if len(ranged.inputFiles()) < 2:
        return dict.fromkeys(totals, lit(0))
    sums = ranged.groupBy(_RANGE).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    # Safe to collect: one row per shuffle partition.
    rows = sums.collect()
    prefix_sums = {}
    for name, data_type in sums.dtypes[1:]:
        sum_by_range = {row[_RANGE]: row[name] for row in rows}
        ordered_sums = (
            sum_by_range.get(i, 0) for i in range(max(sum_by_range, default=0))
        )
        # Use a single literal, which Spark constant-folds into an array during query planning.
        csv_literal = lit(",".join(map(str, accumulate(ordered_sums, initial=0))))
        prefix_sums[name] = split(csv_literal, ",").cast(f"array<{data_type}>")[
            F.col(_RANGE)
        ]
    return prefix_sums
