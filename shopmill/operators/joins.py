"""Join and union helpers shared by the other operators.

Join keys may be heavily skewed. Adaptive query execution (AQE) splits a skewed partition across
tasks, provided that the skewed side is on the left and both sides come directly from a shuffle.

It does not split if the right side turns out to be empty. A right side that is often small, such as
the rejected batches, is therefore materialized first, so Spark knows its size before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a column's distinct non-null values. Hot keys are deduplicated before the shuffle."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def flag_matches(
    df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``keys_df``, whose keys must be unique."""
    lookup_df = keys_df.select(key, lit(True).alias(flag_col))
    return df.join(lookup_df, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to an aggregate grouped by the join key.

    In a plain join Spark would reuse the aggregate's partitioning and could not split the skewed
    partition. A null-safe join hashes its keys differently, so both sides are reshuffled.
    """
    aliases = {name: f"summary_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_unreferenced(
    parents: DataFrame, children: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Add ``unreferenced``, true if no child references the parent, and ``unreferenced_strict``.

    The strict flag follows SQL ``NOT IN`` semantics: one child with a null key makes it false for
    every row. Spark's own ``NOT IN`` would broadcast all children regardless of size. Also returns
    whether all child keys are non-null, meaning that the strict flag can be true.
    """
    no_nulls = children.filter(col(key).isNull()).isEmpty()
    unreferenced = ~col("referenced")
    flagged = (
        flag_matches(parents, distinct_keys(children, key), key, "referenced")
        .withColumns(
            {
                "unreferenced": unreferenced,
                "unreferenced_strict": unreferenced & no_nulls,
            }
        )
        .drop("referenced")
    )
    return flagged, no_nulls
