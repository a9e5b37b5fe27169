"""Helpers for building small shop datasets and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopmill.schema import INCOMING_TABLES, STORED_TABLES, Table
from shopmill.session import create_literal_df

Rows = Iterable[Mapping[str, object]]

INPUT_TABLES = (*STORED_TABLES, *INCOMING_TABLES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,3)": pa.decimal128(14, 3),
}


def fill_required_columns(table: Table, rows: Rows) -> list[dict]:
    """Fill omitted primary keys with the 1-based row number and other required columns with defaults.

    Decimal values may be given as strings or integers.
    """
    filled_rows = []
    for row_number, row in enumerate(rows, start=1):
        # Synthetic placeholder values.
        defaults = {
            table.key: row_number,
            "name": f"Name {row_number}",
            "email": f"{table.name}{row_number}@shop.example",
            "password_hash": "not-a-hash",
            "sku": f"SKU-{row_number}",
            **dict.fromkeys(("price", "unit_price", "subtotal", "amount", "stock"), 10),
            **dict.fromkeys(("quantity", "batch_id", "txn_id", "chunk_id"), 1),
        }
        assert set(row) <= set(table.columns)
        values = {name: row.get(name, defaults.get(name)) for name in table.columns}
        for field in table.fields:
            if field.type.startswith("decimal") and values[field.name] is not None:
                values[field.name] = Decimal(values[field.name])
        filled_rows.append(values)
    return filled_rows


def make_shop(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Build a DataFrame for every stored and incoming table. Omitted tables are empty."""
    return {
        table.name: create_literal_df(
            spark,
            [
                row.values()
                for row in fill_required_columns(table, tables.get(table.name, []))
            ],
            table.ddl,
        )
        for table in INPUT_TABLES
    }


def write_shop(data_dir: Path, **tables: Rows) -> str:
    """Write the same tables as ``make_shop`` to ``<table>.parquet`` files and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = pa.schema(
            (field.name, _ARROW_TYPES[field.arrives_as or field.type])
            for field in table.fields
        )
        arrow_table = pa.Table.from_pylist(
            fill_required_columns(table, tables.get(table.name, [])), schema
        )
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def columns(**values: Iterable) -> list[dict]:
    """Convert equal-length lists of column values to row dicts."""
    return [
        dict(zip(values, row, strict=True))
        for row in zip(*values.values(), strict=True)
    ]


def make_load_lines(
    table_name: str, *raw_lines: str, chunk_id: int = 1, first_row: int = 1
) -> list[dict]:
    """Build the ``bulk_lines`` rows for one chunk."""
    return [
        {
            "table_name": table_name,
            "chunk_id": chunk_id,
            "row_no": row_no,
            "raw_text": raw_text,
        }
        for row_no, raw_text in enumerate(raw_lines, start=first_row)
    ]


def collect_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(column_names or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column_name: str) -> list:
    """Collect one column's values, ordered by the DataFrame's first column."""
    return [row[1] for row in collect_tuples(df, df.columns[0], column_name)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        assert connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []


def query_result(data_dir: str, result_df: DataFrame, sql: str) -> list[tuple]:
    """Run SQL against the tables in ``data_dir``, with ``result_df`` registered as the ``result`` view."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result_df.toArrow())
        return connection.sql(sql).fetchall()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
