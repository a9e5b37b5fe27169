"""Conform incoming rows or load text to a table's schema and record validation errors per row.

Nothing here drops a row or raises on a bad value. The result has a ``faults`` column, which is null
for a valid row and otherwise lists the errors, such as ``email:required,country:fits``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    size,
    struct,
    url_decode,
    when,
)

from shopmill.functions import rules
from shopmill.functions.load_text import violates_type, get_field_text, split_line
from shopmill.functions.times import at
from shopmill.operators.joins import flag_matches
from shopmill.schema import NOW, Field, Shop, Table

ERRORS = "faults"
FORMAT_ERROR = "*:format"

_WELL_FORMED = "well_formatted"


def is_valid() -> Column:
    return col(ERRORS).isNull()


def filter_lines_for_table(lines: DataFrame, table: Table) -> DataFrame:
    """Return the load lines that target the given table."""
    return lines.filter(col("table_name") == table.name)


def fill_missing_columns(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add the table's missing non-key columns, using the derived value, the default or null."""

    def fill_value(field: Field) -> Column:
        if field.product_of:
            return rules.coerce_to_field(math.prod(map(col, field.product_of)), field)
        return (
            at(as_of) if field.default is NOW else lit(field.default).cast(field.type)
        )

    present = set(df.columns)
    missing = {
        field.name: fill_value(field)
        for field in table.fields[1:]
        if field.name not in present
    }
    return df.withColumns(missing) if missing else df


def project_to_schema(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Fill missing columns and select exactly the table's columns. ``df`` must have the key."""
    return fill_missing_columns(df, table, as_of).select(table.columns)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Coerce the table columns present in ``df`` and validate them against the row-level rules.

    Other columns pass through. An explicit null stays null. A derived column cannot be supplied.
    """
    supplied = _supplied_fields(
        table, [name for name in df.columns if name in table.columns]
    )
    return _coerce_and_validate(df, supplied, _row_errors(table, supplied))


def conform_stored_rows(df: DataFrame, table: Table) -> DataFrame:
    """Like ``conform``, for complete stored rows. A wrong subtotal violates the ``derived`` rule."""
    return _coerce_and_validate(df, table.fields, _row_errors(table, table.fields))


def conform_lines(
    lines: DataFrame, table: Table, fields: Sequence[str] = (), escaped: bool = False
) -> DataFrame:
    """Parse, coerce and validate load lines for one table, using ``row_no`` as the key.

    The result has the key, the typed ``fields`` (by default the table's load fields), ``faults``
    and ``line``, a struct of the original line's columns. If ``escaped``, strings are URL-decoded.
    """
    supplied = _supplied_fields(table, fields or table.load_fields)
    errors = _row_errors(table, supplied, from_text=True)
    errors = when(col(_WELL_FORMED), errors).otherwise(FORMAT_ERROR)
    split_df = _split_fields(lines, table, supplied)
    if escaped:
        string_columns = [field.name for field in supplied if field.type == "string"]
        split_df = split_df.withColumns(
            {name: url_decode(name) for name in string_columns}
        )
    return _coerce_and_validate(split_df, supplied, errors).drop(_WELL_FORMED)


def parse_lines(
    lines: DataFrame, table: Table, fields: Sequence[str] = ()
) -> DataFrame:
    """Like ``conform_lines``, but validate only format and types and do not truncate strings.

    All values of an invalid line are null.
    """
    supplied = _supplied_fields(table, fields or table.load_fields)
    errors, values = [], {}
    for field in supplied:
        text = col(field.name)
        typed = text.try_cast(field.type)
        overflows = text.isNotNull() & typed.isNull()
        checks = {"type": violates_type(text, typed, field), "fits": overflows}
        errors.append(rules.first_violation(field.name, checks))
        values[field.name] = when(is_valid(), typed)
    error_list = when(col(_WELL_FORMED), concat_ws(",", *errors)).otherwise(
        FORMAT_ERROR
    )
    split_df = _split_fields(lines, table, supplied)
    return _with_errors(split_df, error_list).withColumns(values).drop(_WELL_FORMED)


def with_foreign_key_errors(
    df: DataFrame, table: Table, shop: Shop, name: str
) -> DataFrame:
    """Add column ``name``, listing the non-null foreign keys that have no parent in ``shop``."""
    flags = {fk: f"known_{fk.name}" for fk in table.references if fk.name in df.columns}
    errors = []
    for field, flag in flags.items():
        df = flag_matches(df, shop[field.parent], field.name, flag)
        is_orphan = col(field.name).isNotNull() & ~col(flag)
        errors.append(rules.first_violation(field.name, {"reference": is_orphan}))
    return df.withColumn(name, rules.format_violations(*errors)).drop(*flags.values())


def conform_with_foreign_keys(df: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Like ``conform``, but also validate foreign keys and keep the original row in ``given``."""
    conformed = conform(df.withColumn("given", struct(*df.columns)), table)
    return (
        with_foreign_key_errors(conformed, table, shop, "missing_parents")
        .withColumn(
            ERRORS, rules.format_violations(col(ERRORS), col("missing_parents"))
        )
        .drop("missing_parents")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and validation errors."""
    return validated_df.filter(~is_valid()).select("given.*", ERRORS)


def _supplied_fields(table: Table, names: Sequence[str]) -> tuple[Field, ...]:
    fields = tuple(map(table.field, names))
    for field in fields:
        if field.product_of:
            raise ValueError(
                f"{table.name}.{field.name} is derived and cannot be supplied"
            )
    if len(set(names)) < len(names):
        raise ValueError(f"a column is listed twice in {list(names)}")
    return fields


def _split_fields(lines: DataFrame, table: Table, fields: Sequence[Field]) -> DataFrame:
    if table.fields[0] in fields:
        raise ValueError(f"{table.key} is taken from row_no and cannot be a load field")
    parts, key = col("parts"), col("line.row_no")
    return lines.select(
        struct(*lines.columns).alias("line"), split_line("raw_text").alias("parts")
    ).select(
        "line",
        key.alias(table.key),
        *(
            get_field_text(parts, index).alias(field.name)
            for index, field in enumerate(fields)
        ),
        ((size(parts) == len(fields)) & key.isNotNull()).alias(_WELL_FORMED),
    )


def _coerce_and_validate(
    df: DataFrame, fields: tuple[Field, ...], errors: Column
) -> DataFrame:
    """Evaluate ``errors`` on both the raw and the coerced values, then keep the coerced ones."""
    validated_df = _with_errors(df.withColumns(_coerced_values(fields)), errors)
    coerced = {
        field.name: _coerced_column(field.name).alias(field.name) for field in fields
    }
    return validated_df.select(
        *(coerced.get(name, name) for name in df.columns), ERRORS
    )


def _coerced_column(name: str) -> Column:
    return col(f"fitted_{name}")


# Cached: building these expressions takes hundreds of JVM calls, and streams need them per batch.
@cache
def _coerced_values(fields: tuple[Field, ...]) -> Mapping[str, Column]:
    return {
        f"fitted_{field.name}": rules.coerce_to_field(col(field.name), field)
        for field in fields
    }


@cache
def _row_errors(
    table: Table, given: tuple[Field, ...], from_text: bool = False
) -> Column:
    """Return the row's validation errors as a comma-separated string, empty for a valid row."""
    errors = {}
    for field in table.fields:
        value = col(field.name)
        coerced = _coerced_column(field.name)
        checks = {}
        if field.product_of and all(
            table.field(name) in given for name in field.product_of
        ):
            factors_valid = coalesce(
                *(errors[name] for name in field.product_of)
            ).isNull()
            derived = rules.coerce_to_field(
                math.prod(map(_coerced_column, field.product_of)), field
            )
            checks["fits"] = factors_valid & derived.isNull()
            if field in given:
                checks["derived"] = factors_valid & ~derived.eqNullSafe(value)
        elif field in given:
            if from_text:
                checks["type"] = violates_type(value, coerced, field)
            checks |= rules.build_field_rules(value, coerced, field)
        elif field.required and field.default is None and field.name != table.key:
            checks["required"] = lit(True)
        errors[field.name] = rules.first_violation(field.name, checks)
    return concat_ws(",", *errors.values())


def _with_errors(df: DataFrame, error_list: Column) -> DataFrame:
    # Predicate pushdown would inline and re-evaluate the whole expression in every later filter on
    # the column. Spark does not push those filters below a generator, so this evaluates it once.
    return (
        df.withColumn(ERRORS, array(error_list))
        .withColumn(ERRORS, explode_outer(ERRORS))
        .withColumn(ERRORS, rules.format_violations(col(ERRORS)))
    )
