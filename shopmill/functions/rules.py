"""Type coercion and field-level validation rules.

Each ``violates_*`` expression is true when its rule is violated. Nulls only violate ``required``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    inline,
    length,
    lit,
    nullif,
    regexp_extract_all,
    rtrim,
    substring,
    when,
)

from shopmill.schema import Field

# Email address format. Anchored with \z because $ also matches before a trailing newline.
EMAIL_PATTERN = r"\A[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+[.][A-Za-z]+\z"


def coerce_to_field(value: Column, field: Field) -> Column:
    """Coerce a value to the field's storage type.

    Strings are truncated to the maximum length only if the excess is all trailing spaces.
    Decimals are rounded to cents, half away from zero, and become null on overflow.
    """
    if field.max_length:
        fits_when_trimmed = length(rtrim(value)) <= field.max_length
        return when(fits_when_trimmed, substring(value, 1, field.max_length)).otherwise(
            value
        )
    return value.try_cast(field.type)


def violates_size_limit(value: Column, coerced: Column, field: Field) -> Column:
    """Check for excess length or numeric overflow. ``coerced`` is the value after coercion."""
    if field.max_length:
        return length(coerced) > field.max_length
    return value.isNotNull() & coerced.isNull()


def violates_range(value: Column, field: Field) -> Column:
    return value <= field.above if field.above is not None else value < field.at_least


def violates_allowed_values(value: Column, field: Field) -> Column:
    return ~value.isin(*field.allowed)


def violates_email_format(value: Column) -> Column:
    return ~value.rlike(EMAIL_PATTERN)


def has_size_limit(field: Field) -> bool:
    return field.max_length is not None or field.type.startswith("decimal")


def has_range(field: Field) -> bool:
    return field.above is not None or field.at_least is not None


def build_field_rules(
    value: Column, coerced: Column, field: Field
) -> dict[str, Column]:
    """Return the field's rules by name, in check order. ``coerced`` is the value after coercion."""
    rules = {}
    if field.required:
        rules["required"] = value.isNull()
    if has_size_limit(field) or field.type == "int":
        rules["fits"] = violates_size_limit(value, coerced, field)
    if has_range(field):
        rules["range"] = violates_range(coerced, field)
    if field.allowed:
        rules["allowed"] = violates_allowed_values(coerced, field)
    if field.is_email:
        rules["email"] = violates_email_format(coerced)
    return rules


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    case_expr = None
    for label, condition in conditions.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return (
        lit(otherwise).cast("string")
        if case_expr is None
        else case_expr.otherwise(otherwise)
    )


def first_violation(column: str, rules: Mapping[str, Column]) -> Column:
    """Return ``column:rule`` for the first violated rule, or null if all rules pass."""
    return first_matching_label(
        {f"{column}:{rule}": violated for rule, violated in rules.items()}
    )


def format_violations(*violations: Column) -> Column:
    """Format a row's violations as e.g. ``name:required,price:range``, or null if it has none."""
    return nullif(concat_ws(",", *violations), lit(""))


def has_violation(violations_col: str, column: str) -> Column:
    """Check whether a violation list contains an entry for ``column``."""
    return concat_ws(",", lit(""), violations_col).contains(f",{column}:")


def explode_violations(violations: Column | str) -> Column:
    """Explode a violation list into one ``column_name, rule`` row per entry."""
    columns, rules = (
        regexp_extract_all(violations, lit(pattern))
        for pattern in ("([^,]+):", ":([^,]+)")
    )
    return inline(arrays_zip(columns, rules)).alias("column_name", "rule")
