"""Read and write bulk load files: headerless UTF-8 TSV files under ``<folder>/<table>/``.

Each line of a *keyed* file starts with the row's primary key. Otherwise the key is the line number
across all of the table's files, ordered by file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from shopmill.functions.load_text import serialize_line
from shopmill.operators.joins import union_all
from shopmill.operators.ordering import with_row_numbers, with_running_totals
from shopmill.schema import BULK_LINES, STORED_TABLES, Shop, Table
from shopmill.session import map_concurrently
from shopmill.sources import files
from shopmill.sources.scratch import materialize
from shopmill.sources.store import read_shop

# Maximum lines per file. Each file is one chunk, which a load accepts or rejects as a whole.
CHUNK_LINES = 200_000


def write_load_files(
    shop: Shop,
    folder: str,
    tables: Sequence[Table] = STORED_TABLES,
    keyed: bool = True,
    chunk_lines: int = CHUNK_LINES,
) -> None:
    """Write each table's load fields as TSV. The table directories must not already exist."""

    def write_table(table: Table) -> None:
        columns = [table.key, *table.load_fields] if keyed else table.load_fields
        lines = shop[table.name].select(serialize_line(table, columns))
        lines.write.option("maxRecordsPerFile", chunk_lines).text(
            f"{folder}/{table.name}"
        )

    map_concurrently(shop[tables[0].name].sparkSession, write_table, tables)


def write_backup(shop: Shop, folder: str) -> None:
    """Write a lossless backup: keyed files with every non-derived column and escaped text."""

    def write_table(table: Table) -> None:
        line = serialize_line(table, [table.key, *table.backup_fields], escaped=True)
        shop[table.name].select(line).write.text(f"{folder}/{table.name}")

    map_concurrently(
        shop[STORED_TABLES[0].name].sparkSession, write_table, STORED_TABLES
    )


def read_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read backup lines, using the primary key as ``line_id`` regardless of source file."""
    lines = read_load_files(spark, folder, keyed=True, line_ids=False)
    return lines.withColumn("line_id", col("row_no"))


def read_load_lines(
    spark: SparkSession, folder: str, keyed: bool = False, line_ids: bool = True
) -> DataFrame:
    """Read the ``bulk_lines`` table in ``folder``, falling back to its load files."""
    tables = read_shop(spark, folder)
    if BULK_LINES.name in tables:
        return tables[BULK_LINES.name]
    return read_load_files(spark, folder, keyed, line_ids)


def read_load_files(
    spark: SparkSession, folder: str, keyed: bool = False, line_ids: bool = True
) -> DataFrame:
    """Union the output of ``read_table_files`` for each stored table that has a subdirectory."""
    entry_names = files.list_names(spark, folder)
    tables = [table for table in STORED_TABLES if table.name in entry_names]
    if not tables:
        raise FileNotFoundError(
            f"{folder} has no folder that is named after a stored table"
        )

    def read_table(table: Table) -> DataFrame:
        return read_table_files(spark, f"{folder}/{table.name}", table, keyed, line_ids)

    return union_all(map_concurrently(spark, read_table, tables))


def read_table_files(
    spark: SparkSession,
    path: str,
    table: Table,
    keyed: bool = False,
    line_ids: bool = True,
) -> DataFrame:
    """Read one table's file or directory into the ``bulk_lines`` schema, plus ``source_file``.

    Numbering lines materializes the text to scratch storage. Keyed files with ``line_ids=False``
    are read in place, and ``line_id`` is null.
    """
    source_file = col("_metadata.file_path").alias("source_file")
    split_start = col("_metadata.file_block_start").alias("split_start")
    file_paths = spark.read.format("binaryFile").load(path).select(source_file)
    lines = spark.read.text(path).select("value", source_file, split_start)
    if line_ids or not keyed:
        lines = _with_line_numbers(lines)
    row_no = col("line_no")
    raw_text = col("value")
    if keyed:
        lines = lines.withColumn("key_and_rest", split(raw_text, "\t", 2))
        row_no = get("key_and_rest", 0).try_cast("bigint")
        # Keep lines with an unparseable key intact; they are rejected later as malformed.
        raw_text = coalesce(when(row_no.isNotNull(), get("key_and_rest", 1)), raw_text)
    # Line IDs are unique across tables and monotonically increasing within each table.
    line_id = (
        col("line_no") * len(STORED_TABLES) + STORED_TABLES.index(table)
        if line_ids
        else lit(None)
    )
    return lines.join(
        with_row_numbers(file_paths, ["source_file"], "chunk_id"), "source_file"
    ).select(
        line_id.cast("bigint").alias("line_id"),
        lit(table.name).alias("table_name"),
        "chunk_id",
        row_no.alias("row_no"),
        raw_text.alias("raw_text"),
        "source_file",
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``. Tasks read each file split sequentially, so only the splits need sorting."""
    lines = materialize(lines.withColumn("read_as", monotonically_increasing_id()))
    split_keys = ["source_file", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("read_as").alias("last")
    )
    split_stats = materialize(
        with_running_totals(split_stats, split_keys, {"last_no": col("lines")})
    )
    line_no = col("last_no") - (col("last") - col("read_as"))
    return lines.join(split_stats, split_keys).withColumn("line_no", line_no)
