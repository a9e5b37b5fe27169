"""Helpers for building and comparing small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopmill.session import create_literal_df

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "cell",
    "band",
    "matches",
    "cut",
    "row_no",
    "epoch",
    "position",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é x \U0001f600\x00",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{i}{'é' * (i % 9)}" for i in rng.choices(range(vocab_size), k=count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), lit("mine"))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def query_multiset(sql: str, data_dir: str, table: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return Counter(connection.sql(sql).fetchall())
