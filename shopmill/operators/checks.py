"""Data quality checks for stored or incoming tables, one per integrity constraint.

The schema determines which columns a check applies to. Each check returns one row per violation,
starting with ``table_name, row_key, column_name``. Redelivered duplicates are reported once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from shopmill.functions import rules
from shopmill.functions.load_text import get_field_text, split_line
from shopmill.operators.conform import filter_lines_for_table
from shopmill.operators.joins import join_aggregate, union_all
from shopmill.schema import BULK_LINES, PRICE_TYPE, STORED_TABLES, Field, Shop, Table

# Takes a column's value and field; returns the violation condition and the details to report.
ValueCheck = Callable[[Column, Field], tuple[Column, Mapping[str, Column]]]


def check_required(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find nulls in required columns. Empty strings are not treated as null."""
    return _run_value_checks(
        shop,
        tables,
        lambda field: field.required,
        lambda value, _: (value.isNull(), {}),
    )


def check_column_limits(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find values that their column would reject, or adjust by trimming padding or rounding.

    Adds ``verdict`` and, for an adjusted value, ``fitted_text`` or ``fitted_price``.
    """

    def check_value(value: Column, field: Field):
        coerced = rules.coerce_to_field(value, field)
        status = rules.first_matching_label(
            {
                "rejected": rules.violates_size_limit(value, coerced, field),
                "adjusted": coerced != value,
            }
        )
        adjusted = when(status == "adjusted", coerced)
        return status.isNotNull(), {
            "verdict": status,
            "fitted_text": adjusted if field.max_length else lit(None).cast("string"),
            "fitted_price": (
                lit(None).cast(PRICE_TYPE) if field.max_length else adjusted
            ),
        }

    return _run_value_checks(shop, tables, rules.has_size_limit, check_value)


def check_ranges(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find numbers that are out of range once rounded to cents. ``bad_value`` keeps 3 decimals."""

    def check_value(value: Column, field: Field):
        is_violation = rules.violates_range(F.round(value, 2), field)
        return is_violation, {"bad_value": value.cast("decimal(14,3)")}

    return _run_value_checks(shop, tables, rules.has_range, check_value)


def check_allowed(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find values that do not exactly match one of their column's allowed values."""

    def check_value(value: Column, field: Field):
        return rules.violates_allowed_values(value, field), {"bad_value": value}

    return _run_value_checks(
        shop, tables, lambda field: bool(field.allowed), check_value
    )


def check_allowed_in_lines(lines: DataFrame) -> DataFrame:
    """Apply the ``check_allowed`` rule to load lines that have the expected number of fields."""

    def find_violations(table: Table, field: Field) -> DataFrame:
        parts = split_line("raw_text")
        value = get_field_text(parts, table.load_fields.index(field.name))
        is_violation = (
            size(parts) == len(table.load_fields)
        ) & rules.violates_allowed_values(value, field)
        return (
            filter_lines_for_table(lines, table)
            .filter(is_violation)
            .select(
                *_violation_columns(BULK_LINES, field.name), value.alias("bad_value")
            )
        )

    return union_all(
        find_violations(table, field)
        for table in STORED_TABLES
        for field in table.fields
        if field.allowed
    )


def check_email(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find malformed email addresses. Values are not trimmed before validation."""

    def check_value(value: Column, _: Field):
        return rules.violates_email_format(value), {"email": value}

    return _run_value_checks(shop, tables, lambda field: field.is_email, check_value)


def check_unique(shop: Shop, column: str, tables: Sequence[Table]) -> DataFrame:
    """Find rows whose non-null value occurs more than once across all the given tables.

    Adds ``shared_value``, cast to string, and its ``occurrences``.
    """
    value = col(column)
    all_values = union_all(
        _deduplicate_redelivered(
            shop[table.name].filter(value.isNotNull()).select(table.key, value), table
        ).select(*_violation_columns(table, column), value.alias("shared_value"))
        for table in tables
    )
    duplicates = (
        all_values.groupBy("shared_value")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    violations = join_aggregate(all_values, duplicates, ["shared_value"])
    return violations.withColumn("shared_value", col("shared_value").cast("string"))


def check_references(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Find non-null foreign keys with no match in their parent table. Adds ``missing_key``."""

    def find_violations(table: Table, field: Field) -> DataFrame:
        orphans = (
            shop[table.name]
            .filter(col(field.name).isNotNull())
            .join(shop[field.parent], field.name, "left_anti")
            .select(
                *_violation_columns(table, field.name),
                col(field.name).alias("missing_key"),
            )
        )
        return _deduplicate_redelivered(orphans, table)

    return union_all(
        find_violations(table, field) for table in tables for field in table.references
    )


def _run_value_checks(
    shop: Shop,
    tables: Sequence[Table],
    applies_to: Callable[[Field], bool],
    check_value: ValueCheck,
) -> DataFrame:
    """Run a check on every column it applies to, in one scan per table."""

    def build_field_check(field: Field) -> tuple[Column, Column]:
        is_violation, details = check_value(col(field.name), field)
        detail_columns = [detail.alias(name) for name, detail in details.items()]
        return is_violation, struct(
            is_violation.alias("found"),
            lit(field.name).alias("column_name"),
            *detail_columns,
        )

    def find_violations(table: Table) -> DataFrame:
        conditions, result_structs = zip(
            *map(build_field_check, filter(applies_to, table.fields)), strict=True
        )
        violations = (
            shop[table.name]
            .filter(greatest(lit(False), *conditions))
            .select(*_violation_columns(table), inline(array(*result_structs)))
            .filter("found")
            .drop("found")
        )
        return _deduplicate_redelivered(violations, table)

    return union_all(
        find_violations(table) for table in tables if any(map(applies_to, table.fields))
    )


def _violation_columns(table: Table, column: str | None = None) -> list[Column]:
    id_columns = [lit(table.name).alias("table_name"), col(table.key).alias("row_key")]
    return [*id_columns, lit(column).alias("column_name")] if column else id_columns


def _deduplicate_redelivered(df: DataFrame, table: Table) -> DataFrame:
    return df.distinct() if table.redelivered else df
