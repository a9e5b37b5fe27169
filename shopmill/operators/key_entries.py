"""A cheap first pass for the key rules, which leaves only few values to be compared exactly.

Every key, unique value and reference becomes an *entry* in a pool such as ``users.user_id``. Its
role is ``unique`` if it holds a value that nobody else may hold, ``reference`` if it needs somebody
to hold the value, and ``parent`` if it satisfies references without having to be unique.

Entries are summed up in blocks of 64 neighbouring numbers, with one bit for each. Keys are mostly
dense, so this shrinks them up to 64 times before the shuffle. Text takes part through its hash; a
collision only makes a sound block look suspect.

A row can also leave a *mark* for its table, so that the same pass tells which tables to read again.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shopmill.schema import STORED_TABLES, Field, Table
from shopmill.sources.scratch import materialize

UNIQUE = "unique"
REFERENCE = "reference"
PARENT = "parent"

_MARKER_FIELD = Field("mark", "bigint")

_KEY_POOLS = [
    (table.name, field.name) for table in STORED_TABLES for field in table.unique_fields
]
_POOLS = [*_KEY_POOLS, *((table.name, _MARKER_FIELD.name) for table in STORED_TABLES)]


def entry(
    owner: str, field: Field, value: Column, role: Column | str = UNIQUE
) -> Column:
    """A struct of ``column_name, role, pool, number, text``, in the pool of table ``owner``."""
    is_text = field.type == "string"
    return struct(
        lit(field.name).alias("column_name"),
        lit(role).alias("role"),
        lit(_POOLS.index((owner, field.name))).alias("pool"),
        (when(value.isNotNull(), xxhash64(value)) if is_text else value).alias(
            "number"
        ),
        (value if is_text else lit(None).cast("string")).alias("text"),
    )


def mark(table: Table) -> Column:
    """The entry that marks a table: a reference into a pool where nobody holds a value."""
    return entry(table.name, _MARKER_FIELD, lit(0).cast(_MARKER_FIELD.type), REFERENCE)


def explode_entries(
    rows: DataFrame, entries: list[Column], *kept: Column | str
) -> DataFrame:
    """One row for each entry that has a value, next to the ``kept`` columns."""
    return rows.select(*kept, inline(array(*entries))).filter(col("number").isNotNull())


def get_unique_entries(rows: DataFrame, table: Table, *kept: Column | str) -> DataFrame:
    """The ``unique`` entries of those of the table's unique columns that ``rows`` has."""
    fields = [field for field in table.unique_fields if field.name in rows.columns]
    return explode_entries(
        rows, [entry(table.name, it, col(it.name)) for it in fields], *kept
    )


def find_suspect_blocks(entries: DataFrame) -> DataFrame:
    """The blocks in which a number is held twice or referred to in vain.

    If there are none, the plan says so, and questions about them start no job.
    """
    summed = _with_block(entries).groupBy("pool", "block").agg(_is_suspect_block())
    blocks = materialize(summed.filter("odd"))
    return blocks.limit(0) if blocks.isEmpty() else blocks


def get_marked_tables(blocks: DataFrame) -> list[str]:
    """The names of the tables that have a ``mark`` among the odd blocks."""
    # At most one row per stored table.
    return [_POOLS[row.pool][0] for row in blocks.filter(_is_marker()).collect()]


def find_suspect_entries(
    entries: DataFrame, blocks: DataFrame | None = None
) -> DataFrame | None:
    """The entries of odd blocks, if any, without marks. Give the ``blocks`` if they are known.

    They come with a ``claim``, a text that is equal exactly if pool and value are.
    """
    blocks = (find_suspect_blocks(entries) if blocks is None else blocks).filter(
        ~_is_marker()
    )
    if blocks.isEmpty():
        return None
    claim = concat_ws(":", "pool", coalesce("text", col("number").cast("string")))
    return (
        _with_block(entries.filter(~_is_marker()))
        .join(blocks, ["pool", "block"], "left_semi")
        .withColumn("claim", claim)
        .drop("pool", "block", "number", "text")
    )


def _with_block(entries: DataFrame) -> DataFrame:
    return entries.withColumn("block", shiftright("number", 6))


def _is_marker() -> Column:
    return col("pool") >= len(_KEY_POOLS)


@cache
def _is_suspect_block() -> Column:
    role, number = col("role"), col("number")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )

    def bits(included: Column) -> Column:
        return bit_or(when(included, bit).otherwise(0))

    repeated = count_if(role == UNIQUE) > bit_count(bits(role == UNIQUE))
    dangling = (
        bits(role == REFERENCE).bitwiseAND(bitwise_not(bits(role != REFERENCE))) != 0
    )
    return (repeated | dangling).alias("odd")
