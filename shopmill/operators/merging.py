"""Merges that remap keys: appending another shop's load text and deduplicating user accounts."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    translate,
)

from shopmill.change import Change
from shopmill.operators.admission import LOADED, validate_lines
from shopmill.operators.conform import (
    ERRORS,
    project_to_schema,
    conform_lines,
    filter_lines_for_table,
)
from shopmill.operators.joins import join_aggregate, union_all
from shopmill.operators.ordering import get_next_key, with_row_numbers
from shopmill.schema import DEPENDENCY_LEVELS, ORDERS, STORED_TABLES, USERS, Shop, Table
from shopmill.session import map_concurrently
from shopmill.sources.scratch import materialize

REJECTED_LINES = "rejected_lines"


def append_lines(
    shop: Shop,
    lines: DataFrame,
    as_of: datetime,
    fields: Mapping[str, Sequence[str]] | None = None,
) -> Change:
    """Append load lines, which reference each other by ``row_no``, to a populated shop with new keys.

    A line is ``rejected`` if a load into an empty shop would reject it, and goes to
    ``rejected_lines``. It is ``known`` if its email, category name or SKU is already stored, and
    then maps to the lowest matching key. All others are ``added``, with their foreign keys remapped
    to their parents' keys. ``fields`` overrides the default load fields per table. The report has
    ``line_id, table_name, outcome, row_key``.
    """
    conformed = {
        table: conform_lines(
            filter_lines_for_table(lines, table),
            table,
            (fields or {}).get(table.name, ()),
        )
        for table in STORED_TABLES
    }
    valid_rows, key_mappings, added_rows = {}, {}, {}

    def append_table(table: Table) -> DataFrame:
        validated_df = materialize(validate_lines(conformed[table], table, valid_rows))
        is_loaded = col("outcome") == LOADED
        valid_rows[table.name] = validated_df.filter(is_loaded)
        df = _with_existing_key(valid_rows[table.name], table, shop)
        matched_df = df.filter(isnotnull("row_key")).withColumn("outcome", lit("known"))
        new_df = df.filter(isnull("row_key")).withColumn("outcome", lit("added"))
        new_df = with_row_numbers(
            new_df, ["arrival"], "row_key", get_next_key(shop, table)
        )
        key_mappings[table.name] = matched_df.unionByName(new_df).select(
            table.key, "row_key"
        )
        added_rows[table.name] = project_to_schema(
            _remap_keys(new_df, table, key_mappings), table, as_of
        )
        rejected_df = validated_df.filter(~is_loaded).withColumnRenamed(
            "outcome", "reason"
        )
        rejected_df = rejected_df.withColumn("outcome", lit("rejected"))
        return (
            matched_df.unionByName(new_df)
            .unionByName(rejected_df, allowMissingColumns=True)
            .select("arrival", lit(table.name), "outcome", "row_key", "reason", ERRORS)
            .toDF("line_id", "table_name", "outcome", "row_key", "reason", ERRORS)
        )

    spark = lines.sparkSession
    outcomes = union_all(
        [
            df
            for level in DEPENDENCY_LEVELS
            for df in map_concurrently(spark, append_table, level)
        ]
    )
    reasons = outcomes.filter(isnotnull("reason")).select("line_id", "reason", ERRORS)
    return Change(
        append={
            **added_rows,
            REJECTED_LINES: lines.drop("source_file").join(reasons, "line_id"),
        },
        report=outcomes.drop("reason", ERRORS),
    )


def merge_duplicate_users(shop: Shop) -> Change:
    """Merge accounts whose emails match ignoring ASCII case into the oldest (lowest ``user_id``).

    The duplicates are deleted and their orders are reassigned to the surviving account. The report
    has ``user_id, kept_user_id`` for the deleted accounts.
    """
    normalized_email = translate(
        "email", string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")
    accounts = shop["users"].dropna(subset="email").select("user_id", normalized_email)
    duplicate_groups = (
        accounts.groupBy("folded")
        .agg(F.min("user_id").alias("kept_user_id"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    id_mapping = materialize(
        join_aggregate(accounts, duplicate_groups, ["folded"])
        .filter(col("user_id") != col("kept_user_id"))
        .select("user_id", "kept_user_id")
    )
    if id_mapping.isEmpty():
        return Change(report=id_mapping)
    orders = shop["shop_orders"].join(id_mapping, "user_id", "left")
    orders = orders.withColumn("user_id", coalesce("kept_user_id", "user_id"))
    updated_tables = {
        "users": shop["users"]
        .join(id_mapping, "user_id", "left_anti")
        .select(USERS.columns),
        "shop_orders": orders.select(ORDERS.columns),
    }
    return Change(replace=updated_tables, report=id_mapping)


def _with_existing_key(df: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Add ``row_key``: the lowest stored key that matches the row's natural key, or null."""
    natural_key_cols = [
        field.name for field in table.unique_fields[1:] if not field.parent
    ]
    if not natural_key_cols or natural_key_cols[0] not in df.columns:
        return df.withColumn("row_key", lit(None).cast("bigint"))
    existing_keys = (
        shop[table.name]
        .groupBy(*natural_key_cols)
        .agg(F.min(table.key).alias("row_key"))
    )
    return materialize(df.join(existing_keys, natural_key_cols, "left"))


def _remap_keys(
    df: DataFrame, table: Table, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the source row numbers in primary and foreign keys with the mapped ``row_key``."""
    df = df.withColumn(table.key, col("row_key"))
    for field in table.references:
        if field.name in df.columns:
            df = df.drop("row_key").join(key_mappings[field.parent], field.name, "left")
            df = df.withColumn(field.name, col("row_key"))
    return df
