"""Parsing and serialization of load text: headerless, unquoted, tab-separated values (TSV).

Spark's CSV reader cannot distinguish empty fields from nulls, so lines are split manually.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    replace,
    split,
    translate,
)

from shopmill.functions.times import format_timestamp
from shopmill.schema import TIMESTAMP_TYPE, Field, Table

NULL_MARKER = "\\N"

# Accepted format for each type. Spark's casts are more lenient, accepting e.g. 1e3 or "yes".
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(\.[0-9]+)?",
    "boolean": r"(?i:true|false|t|f)",
    TIMESTAMP_TYPE: (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"
    ),
}


def split_line(line: Column | str) -> Column:
    return split(line, "\t", -1)


def get_field_text(fields: Column, index: int) -> Column:
    """Return the field at ``index``, or null if it is the null marker or out of bounds."""
    return nullif(get(fields, index), lit(NULL_MARKER))


def violates_type(text: Column, cast_value: Column, field: Field) -> Column:
    """Check whether ``text``, which casts to ``cast_value``, is invalid for the field's type.

    Decimal overflow does not count as a type violation.
    """
    base_type = field.type.partition("(")[0]
    if base_type == "string":
        return lit(False)
    is_malformed = ~text.rlike(rf"\A *{_TYPE_PATTERNS[base_type]} *\z")
    if base_type != "decimal":
        is_malformed |= cast_value.isNull()
    return text.isNotNull() & is_malformed


def sanitize_text(value: Column) -> Column:
    """Make text TSV-safe by replacing tabs and line breaks with spaces and removing backslashes."""
    return translate(value, "\t\n\r\\", "   ")


def escape_text(value: Column) -> Column:
    """Make text TSV-safe by percent-encoding it. ``url_decode`` restores the original exactly."""
    for character in "%+\t\n\r\\":
        value = replace(value, lit(character), lit(f"%{ord(character):02X}"))
    return value


def serialize_line(
    table: Table, columns: Sequence[str], escaped: bool = False
) -> Column:
    """Serialize ``columns`` as a TSV line. Strings are escaped if ``escaped``, else sanitized."""

    def serialize_field(field: Field) -> Column:
        value = col(field.name)
        if field.type == "string":
            return escape_text(value) if escaped else sanitize_text(value)
        return (
            format_timestamp(value)
            if field.type == TIMESTAMP_TYPE
            else value.cast("string")
        )

    fields = [
        coalesce(serialize_field(table.field(name)), lit(NULL_MARKER))
        for name in columns
    ]
    return concat_ws("\t", *fields)
