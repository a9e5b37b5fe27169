"""Insert incoming rows into any stored table, with validation, defaults and generated keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shopmill.change import Change
from shopmill.functions.rules import first_matching_label
from shopmill.operators.admission import decide_batches, get_rejected_batches
from shopmill.operators.conform import (
    ERRORS,
    conform,
    fill_missing_columns,
    is_valid,
    get_rejected_rows,
    conform_with_foreign_keys,
)
from shopmill.operators.joins import distinct_keys
from shopmill.operators.ordering import with_new_keys
from shopmill.schema import Field, Shop, Table
from shopmill.sources.scratch import materialize


def insert_rows(
    shop: Shop,
    table: Table,
    df: DataFrame,
    order_col: str,
    as_of: datetime,
    quarantine_table: str | None = None,
) -> Change:
    """Insert rows as if one at a time, ordered by ``order_col``, an extra column that is unique.

    A row that violates a row-level rule or a foreign key is ``invalid`` and goes to
    ``quarantine_table``, if given. A row whose unique value is already stored, or appeared earlier
    in the input, is a ``duplicate`` and is skipped. The report has ``order_col``, ``outcome`` and,
    for ``inserted`` rows, all columns as stored.
    """
    validated_df = materialize(conform_with_foreign_keys(df, table, shop))
    valid_df = fill_missing_columns(validated_df.filter(is_valid()), table, as_of)
    new_df = valid_df.select(order_col, *table.columns[1:])
    for field in table.unique_fields[1:]:
        existing_values = distinct_keys(shop[table.name], field.name)
        new_df = _deduplicate_by_field(new_df, field, order_col).join(
            existing_values, field.name, "left_anti"
        )
    inserted_df = with_new_keys(new_df, [order_col], shop, table)
    outcome = first_matching_label(
        {"invalid": ~is_valid(), "duplicate": col(table.key).isNull()},
        otherwise="inserted",
    )
    report = (
        validated_df.select(order_col, ERRORS)
        .join(inserted_df, order_col, "left")
        .select(order_col, outcome.alias("outcome"), *table.columns)
    )
    quarantined = (
        {quarantine_table: get_rejected_rows(validated_df)} if quarantine_table else {}
    )
    return Change(
        append={table.name: inserted_df.select(table.columns), **quarantined},
        report=report,
    )


def insert_batches(
    shop: Shop,
    table: Table,
    df: DataFrame,
    batch_col: str,
    order_col: str,
    as_of: datetime,
    quarantine_table: str,
) -> Change:
    """Insert batches in ascending order, each one atomically, as if using savepoints.

    A rejected batch does not block later ones; its rows go to ``quarantine_table`` with the reason.
    The report has ``batch_col``, ``row_count``, the ``outcome`` of ``decide_batches`` and
    ``first_key``.
    """
    input_df = df.withColumns({"given": struct(*df.columns), "batch": col(batch_col)})
    conformed_df = materialize(conform(input_df, table))
    batch_outcomes = decide_batches(conformed_df, table, shop)
    rejected_batches = get_rejected_batches(batch_outcomes)
    accepted_df = fill_missing_columns(
        conformed_df.join(rejected_batches, "batch", "left_anti"), table, as_of
    )
    sort_cols = ["batch", order_col]
    inserted_df = with_new_keys(
        accepted_df.select(*sort_cols, *table.columns[1:]), sort_cols, shop, table
    )
    rejected_df = conformed_df.join(rejected_batches, "batch").select(
        "given.*", "outcome", ERRORS
    )
    first_keys = inserted_df.groupBy("batch").agg(F.min(table.key).alias("first_key"))
    return Change(
        append={
            table.name: inserted_df.select(table.columns),
            quarantine_table: rejected_df,
        },
        report=batch_outcomes.join(first_keys, "batch", "left").withColumnRenamed(
            "batch", batch_col
        ),
    )


def _deduplicate_by_field(df: DataFrame, field: Field, order_col: str) -> DataFrame:
    value = col(field.name)
    # Nulls are never duplicates, so each one gets its own window partition.
    partition_cols = (
        [value] if field.required else [value, when(value.isNull(), col(order_col))]
    )
    # Spark also applies a row_number filter before the shuffle, which reduces skew from hot keys.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return df.withColumn("turn", row_number).filter(col("turn") == 1).drop("turn")
