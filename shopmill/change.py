"""Change sets that describe an operator's pending writes to the shop's tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shopmill.schema import Shop, Table


class ChangeRefused(ValueError):
    """Raised when a change would violate a constraint. No part of the change is applied."""


@dataclass(frozen=True)
class Change:
    """Writes to one or more tables that must be applied atomically.

    Attributes:
        replace: full replacement contents, keyed by table name.
        append: rows to append, keyed by table name. Missing tables are created.
        report: the outcome for each input row, if the operator reports one.
        updated: the existing rows whose values change, used for row counts.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    report: DataFrame | None = None
    updated: DataFrame | None = None

    def applied_to(self, shop: Shop) -> Shop:
        """Return a view of the shop with this change applied, without writing anything."""
        changed_tables = dict(self.replace)
        for name, df in self.append.items():
            changed_tables[name] = shop[name].unionByName(df) if name in shop else df
        return ChainMap(changed_tables, shop)


def update(
    table: Table, df: DataFrame, column: str, value: Column, condition: Column
) -> Change:
    """Set ``column`` to ``value`` where ``condition`` is true. A null condition counts as false."""
    new_value = when(condition, value).otherwise(col(column))
    return Change(
        replace={table.name: df.withColumn(column, new_value).select(table.columns)},
        updated=df.filter(condition & ~value.eqNullSafe(col(column))).select(table.key),
    )


def require_no_violations(violations_df: DataFrame, reason: str) -> None:
    """Raise ``ChangeRefused`` with an example row if ``violations_df`` is not empty."""
    # Sorting forces a single parallel scan; a plain first() would scan a few partitions at a time.
    example = violations_df.orderBy(violations_df.columns).first()
    if example is not None:
        raise ChangeRefused(f"{reason}, for example {example.asDict()}")
