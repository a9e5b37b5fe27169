"""Validate typed tables and raw load lines against all integrity rules.

The row-level and key constraints of all tables share one scan and one aggregation. Rows are
rescanned only to list the violations detected. Each value is reported with the first rule it fails.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, count_if, lit, when

from shopmill.change import require_no_violations
from shopmill.functions.rules import explode_violations, has_violation
from shopmill.operators.conform import (
    ERRORS,
    FORMAT_ERROR,
    conform_stored_rows,
    conform_lines,
    filter_lines_for_table,
)
from shopmill.operators.joins import join_aggregate, union_all
from shopmill.operators.key_entries import (
    PARENT,
    REFERENCE,
    UNIQUE,
    entry,
    explode_entries,
    get_unique_entries,
    mark,
    get_marked_tables,
    find_suspect_blocks,
    find_suspect_entries,
)
from shopmill.schema import STORED_TABLES, Field, Shop, Table, get_child_tables
from shopmill.session import map_concurrently
from shopmill.sources.scratch import materialize

_ROW_ID_COLUMNS = ["table_name", "row_key"]

# A table's row-level violations and its entries for the key constraint checks.
_ErrorsAndEntries = tuple[DataFrame, DataFrame]


def validate(shop: Shop, tables: Collection[Table] = STORED_TABLES) -> DataFrame:
    """Return ``table_name, row_key, column_name, rule`` for each invalid stored value."""
    other_tables = {
        t.name: shop[t.name]
        for t in STORED_TABLES
        if t not in tables and t.name in shop
    }
    return validate_additions(
        other_tables, {table.name: shop[table.name] for table in tables}
    )


def find_new_violations(
    before: Shop, after: Shop, changed_tables: Collection[Table]
) -> DataFrame:
    """Return the violations introduced by a change to the given tables.

    Child tables are revalidated only if keys were removed from their parent.
    """
    affected = set(changed_tables)
    for table in changed_tables:
        children = {child for child, _ in get_child_tables(table.name)}
        deleted_rows = before[table.name].join(
            after[table.name], table.key, "left_anti"
        )
        if children - affected and not deleted_rows.isEmpty():
            affected |= children
    violations = materialize(validate(after, affected))
    return (
        violations
        if violations.isEmpty()
        else materialize(violations.subtract(validate(before, affected)))
    )


def validate_additions(shop: Shop, additions: Shop) -> DataFrame:
    """Like ``validate``, but for rows to be inserted. Existing violations are not reported."""

    def check_table(table: Table) -> _ErrorsAndEntries:
        df = _with_row_id(
            conform_stored_rows(additions[table.name], table), table, table.key
        )
        return _extract_errors_and_entries(df, table)

    targets = [table for table in STORED_TABLES if table.name in additions]
    parents = {field.parent for table in targets for field in table.references}
    related = [
        table for table in STORED_TABLES if table in targets or table.name in parents
    ]
    existing_entries = [
        get_unique_entries(shop[table.name], table)
        for table in related
        if table.name in shop
    ]
    spark = additions[targets[0].name].sparkSession
    return _find_violations(
        map_concurrently(spark, check_table, targets), existing_entries
    )


def require_valid(shop: Shop, additions: Shop) -> None:
    """Raise ``ChangeRefused`` if any row to be inserted violates a rule."""
    require_no_violations(validate_additions(shop, additions), "new rows break a rule")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id, table_name, column_name, rule`` for each violation in raw load lines.

    Any line for a parent table satisfies foreign keys, even if it is invalid, so that one bad
    parent does not cascade to all its children. A line with the wrong number of fields is reported
    only for that violation.
    """

    def check_table(table: Table) -> _ErrorsAndEntries:
        df = conform_lines(filter_lines_for_table(lines, table), table)
        key_cols = dict.fromkeys(
            field.name for field in (*table.unique_fields, *table.references)
        )
        df = materialize(
            _with_row_id(df, table, "line.line_id").select(
                *_ROW_ID_COLUMNS, ERRORS, *key_cols
            )
        )
        return _extract_errors_and_entries(df, table)

    results = map_concurrently(lines.sparkSession, check_table, STORED_TABLES)
    primary_keys = [f"{table.name}.{table.key}" for table in STORED_TABLES]
    is_primary_key = concat_ws(".", "table_name", "column_name").isin(primary_keys)
    return _find_violations(results).select(
        col("row_key").alias("line_id"),
        "table_name",
        when(is_primary_key, "row_no")
        .otherwise(col("column_name"))
        .alias("column_name"),
        "rule",
    )


def _extract_errors_and_entries(df: DataFrame, table: Table) -> _ErrorsAndEntries:
    return df.select(*_ROW_ID_COLUMNS, explode_violations(ERRORS)), _build_key_entries(
        df, table
    )


def _find_violations(
    results: Sequence[_ErrorsAndEntries], existing_entries: Sequence[DataFrame] = ()
) -> DataFrame:
    """Combine the row-level violations of conformed rows with key violations across rows."""
    row_errors, entries = map(union_all, zip(*results, strict=True))
    if existing_entries:
        entries = entries.unionByName(
            union_all(existing_entries), allowMissingColumns=True
        )
    blocks = find_suspect_blocks(entries)
    # table_name is a literal per table, so Spark prunes the scans of tables with no invalid rows.
    row_errors = row_errors.filter(col("table_name").isin(get_marked_tables(blocks)))
    candidates = find_suspect_entries(entries, blocks)
    return (
        row_errors
        if candidates is None
        else row_errors.unionByName(_find_key_violations(candidates))
    )


def _find_key_violations(candidates: DataFrame) -> DataFrame:
    candidates = materialize(candidates)
    role = col("role")
    violated_rule = when(count_if(role == UNIQUE) > 1, UNIQUE).when(
        bool_and(role == REFERENCE), REFERENCE
    )
    invalid_keys = candidates.groupBy("claim").agg(violated_rule.alias("role")).dropna()
    # A missing parent takes precedence over a duplicate; min() relies on their alphabetical order.
    return (
        join_aggregate(
            candidates.dropna(subset="table_name"),
            invalid_keys,
            ["claim", "role"],
            "left_semi",
        )
        .groupBy(*_ROW_ID_COLUMNS, "column_name")
        .agg(F.min(role).alias("rule"))
    )


def _with_row_id(df: DataFrame, table: Table, row_key: str) -> DataFrame:
    return df.withColumns({"table_name": lit(table.name), "row_key": col(row_key)})


def _build_key_entries(df: DataFrame, table: Table) -> DataFrame:
    """Build key entries for conformed rows. A value failing a row rule only flags its table."""
    is_well_formed = ~col(ERRORS).eqNullSafe(FORMAT_ERROR)

    def null_if_invalid(field: Field) -> Column:
        return when(
            is_well_formed & ~has_violation(ERRORS, field.name), col(field.name)
        )

    key, *other_unique_fields = table.unique_fields
    entries = [
        entry(
            table.name,
            key,
            col(key.name),
            when(is_well_formed, UNIQUE).otherwise(PARENT),
        ),
        *(
            entry(table.name, field, null_if_invalid(field))
            for field in other_unique_fields
        ),
        *(
            entry(field.parent, field, null_if_invalid(field), REFERENCE)
            for field in table.references
        ),
        when(col(ERRORS).isNotNull(), mark(table)),
    ]
    return explode_entries(df, entries, *_ROW_ID_COLUMNS)
