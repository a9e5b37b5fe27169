"""Match rows to uniformly sampled rows from a table of any size.

The table is indexed from 0 to n - 1, each input row is assigned a random position, and the two are
joined on that position. Gaps in the key sequence therefore do not bias the sample.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from shopmill.functions.draws import RowRandom
from shopmill.operators.ordering import with_row_numbers


class PositionIndex:
    """Indexes a table's rows by position in key order. The first column must be the key."""

    def __init__(self, df: DataFrame):
        self._rows, self._key = df, df.columns[0]
        self.count, self._lowest, max_key = df.agg(
            F.count("*"), F.min(self._key), F.max(self._key)
        ).first()
        self._gapless = self.count > 0 and max_key - self._lowest + 1 == self.count

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with a ``position`` column. Skips the sort if the keys are contiguous."""
        if self._gapless:
            return self._rows.withColumn("position", col(self._key) - self._lowest)
        return with_row_numbers(self._rows, [self._key], "position", start=0)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Replace the ``position`` column with the columns of the indexed row at that position."""
        if self._gapless and len(self._rows.columns) == 1:
            return df.withColumn(self._key, col("position") + self._lowest).drop(
                "position"
            )
        return df.join(self.rows, "position", "left").drop("position")


def assign_random_parent(
    df: DataFrame, parents_df: DataFrame, rng: RowRandom
) -> DataFrame:
    """Add the columns of a parent sampled independently per row, or nulls if there are none."""
    index = PositionIndex(parents_df)
    position = rng.below(parents_df.columns[0], max(index.count, 1))
    return index.look_up(df.withColumn("position", position))


def sample_per_row(
    df: DataFrame, pool_df: DataFrame, count: int, rng: RowRandom
) -> DataFrame:
    """Pair each row with up to ``count`` rows sampled from ``pool_df`` without replacement.

    A smaller pool is used in full. Each row's samples are numbered from 1 in ``draw_no``.
    """
    index = PositionIndex(pool_df)
    if min(count, index.count) < 1:
        df = df.limit(0)
    positions = rng.different_below(
        pool_df.columns[0], index.count, min(count, index.count)
    )
    exploded_df = df.select("*", posexplode(positions).alias("draw_no", "position"))
    return index.look_up(exploded_df.withColumn("draw_no", col("draw_no") + 1))
