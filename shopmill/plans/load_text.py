"""Jobs that convert between tables and TSV load files: parse, append, export and restore."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from shopmill.change import Change, require_no_violations
from shopmill.functions.load_text import serialize_line
from shopmill.operators import conform
from shopmill.operators.joins import union_all
from shopmill.operators.merging import REJECTED_LINES, append_lines
from shopmill.operators.ordering import get_next_key
from shopmill.operators.statistics import MONEY_COLUMNS, control_total
from shopmill.operators.validation import require_valid
from shopmill.plans import AS_OF
from shopmill.plans.bulk_load import load_lines
from shopmill.schema import ORDER_LINES, PRODUCTS, STORED_TABLES, USERS, Table
from shopmill.session import map_concurrently
from shopmill.sources import load_files
from shopmill.sources.scratch import new_output_folder, new_scratch_path, scratch_scope
from shopmill.sources.store import Store, open_store, open_output_store, read_shop


def load_tsv_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyed: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse user load lines into typed columns, setting ``parsed`` to false for malformed lines.

    In strict mode a malformed line raises ``ChangeRefused`` instead. With ``out_dir`` the
    rows are also written to ``parsed_users``.
    """
    lines = conform.filter_lines_for_table(
        load_files.read_load_lines(spark, data_dir, keyed), USERS
    )
    rows = conform.parse_lines(lines, USERS)
    if strict:
        malformed = rows.filter(~conform.is_valid()).select(
            "line.line_id", conform.ERRORS
        )
        require_no_violations(malformed, "a line cannot be read")
    is_parsed = conform.is_valid().alias("parsed")
    users = rows.select("line.line_id", "user_id", is_parsed, *USERS.load_fields)
    if out_dir is None:
        return users
    change = Change(replace={"parsed_users": users})
    return Store(spark, out_dir).commit("load_tsv_users", change)["parsed_users"]


def conform_products(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    keyed: bool = False,
    fields: Sequence[str] = PRODUCTS.load_fields,
) -> DataFrame:
    """Return valid product load lines conformed to the table schema, with defaults applied."""
    rows = _conform_valid_rows(
        load_files.read_load_lines(spark, data_dir, keyed), PRODUCTS, fields, as_of
    )
    return rows.select("line.line_id", *PRODUCTS.columns)


def conform_order_lines(
    spark: SparkSession,
    data_dir: str,
    keyed: bool = False,
    fields: Sequence[str] = ORDER_LINES.load_fields,
) -> DataFrame:
    """Return valid ``order_lines`` load lines as typed rows with computed subtotals."""
    lines = load_files.read_load_lines(spark, data_dir, keyed)
    rows = _conform_valid_rows(lines, ORDER_LINES, fields, AS_OF)
    return rows.select("line.line_id", "line.row_no", *ORDER_LINES.columns[1:])


def export_tsv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the shop as keyed TSV files, one directory per table, and return the written lines."""
    export_dir = out_dir or new_output_folder(spark)
    load_files.write_load_files(read_shop(spark, data_dir), export_dir)
    return union_all(
        spark.read.text(f"{export_dir}/{table.name}").select(
            lit(table.name).alias("table_name"),
            substring_index("value", "\t", 1).cast("bigint").alias("row_key"),
            col("value").alias("line_text"),
        )
        for table in STORED_TABLES
    )


def restore_from_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Verify the backup round trip: export the shop as text, restore it and compare the tables.

    The restore is a single commit that rejects only invalid rows and their child rows.
    Returns per-table counts of exported, restored, rejected and differing rows, and both money sums.
    """
    shop = read_shop(spark, data_dir)
    store = open_output_store(spark, out_dir)
    with scratch_scope(spark):
        backup_dir = new_scratch_path(spark)
        load_files.write_backup(shop, backup_dir)
        load_lines(store, load_files.read_backup(spark, backup_dir), as_of, backup=True)
    return union_all(
        _compare_restored(shop[table.name], store.current[table.name], table)
        for table in STORED_TABLES
    )


def append_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    text_dir: str | None = None,
    keyed: bool = False,
    columns: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Append another shop's load lines with new keys and return each line's outcome and stored row.

    The input is the ``bulk_lines`` table or the load files in ``text_dir`` (default: ``data_dir``).
    ``columns`` lists, as ``table.column``, the input fields of tables with a non-default layout.
    In strict mode any line that is not added raises ``ChangeRefused`` and nothing is written.
    """
    fields_by_table = {table.name: [] for table in STORED_TABLES}
    for table_name, _, column in (name.partition(".") for name in columns):
        if table_name not in fields_by_table:
            raise ValueError(f"there is no stored table {table_name!r}")
        fields_by_table[table_name].append(column)
    store = open_store(spark, data_dir, out_dir)
    lines = load_files.read_load_lines(spark, text_dir or data_dir, keyed)
    change = append_lines(store.current, lines, as_of, fields_by_table)
    if strict:
        require_no_violations(
            change.report.filter(col("outcome") != "added"), "a line cannot be added"
        )

    def append_table(table: Table) -> DataFrame:
        return txn.append(table.name, change.append[table.name]).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            serialize_line(table, table.columns).alias("stored_text"),
        )

    with store.transaction("append_text") as txn:
        written_rows = union_all(map_concurrently(spark, append_table, STORED_TABLES))
        txn.append(REJECTED_LINES, change.append[REJECTED_LINES])
    enriched_report = change.report.join(
        written_rows, ["table_name", "row_key"], "left"
    )
    return enriched_report.select(*change.report.columns, "stored_text")


def append_file(
    store: Store,
    table: Table,
    path: str,
    fields: Sequence[str] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append a load file or directory to a table, assigning the next keys, and return the new rows.

    ``fields`` lists the input columns if they differ from the usual ones; omitted columns get their
    defaults. Any invalid line raises ``ChangeRefused`` and nothing is appended.
    """
    lines = load_files.read_table_files(store.spark, path, table)
    rows = conform.conform_lines(lines, table, fields)
    invalid_rows = rows.filter(~conform.is_valid())
    require_no_violations(
        invalid_rows.select("line.row_no", "line.source_file", conform.ERRORS),
        "a line is bad",
    )
    with store.transaction(f"append text to {table.name}") as txn:
        txn.create(*STORED_TABLES)
        keyed_rows = rows.withColumn(
            table.key, col(table.key) + (get_next_key(txn, table) - 1)
        )
        added_rows = txn.append(
            table.name, conform.project_to_schema(keyed_rows, table, as_of)
        )
        require_valid(store.current, {table.name: added_rows})
    return added_rows


def _compare_restored(
    exported: DataFrame, restored: DataFrame, table: Table
) -> DataFrame:
    # Build the structs after the join, since flat columns take less space in a shuffle.
    old_cols, new_cols = (
        [col(f"{side}.{name}") for name in table.columns] for side in ("old", "new")
    )
    row_pairs = (
        exported.alias("old")
        .join(restored.alias("new"), old_cols[0] == new_cols[0], "left")
        .select(struct(*old_cols), when(new_cols[0].isNotNull(), struct(*new_cols)))
        .toDF("old", "new")
    )
    money_col = MONEY_COLUMNS.get(table.name)
    return row_pairs.agg(
        lit(table.name).alias("table_name"),
        count("old").alias("rows_exported"),
        count("new").alias("rows_restored"),
        count_if(isnull("new")).alias("rows_rejected"),
        count_if(col("old") != col("new")).alias("rows_differing"),
        control_total(money_col and f"old.{money_col}").alias("money_exported"),
        control_total(money_col and f"new.{money_col}").alias("money_restored"),
    )


def _conform_valid_rows(
    lines: DataFrame, table: Table, fields: Sequence[str], as_of: datetime
) -> DataFrame:
    rows = conform.conform_lines(
        conform.filter_lines_for_table(lines, table), table, fields
    )
    return conform.fill_missing_columns(rows.filter(conform.is_valid()), table, as_of)
