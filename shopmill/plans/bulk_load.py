"""Bulk load jobs that overwrite the shop in dependency order, validating per chunk or per line.

``data_dir`` holds a ``bulk_lines`` table or one directory of TSV files per stored table.
Set ``keyed`` if each line of those files starts with its primary key, as in exported files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Iterator
from datetime import datetime
from functools import partial
from itertools import islice, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from shopmill.change import Change
from shopmill.operators.admission import (
    LOADED,
    decide_batches,
    validate_lines,
    get_rejected_batches,
)
from shopmill.operators.conform import (
    ERRORS,
    project_to_schema,
    conform_lines,
    filter_lines_for_table,
)
from shopmill.operators.joins import union_all
from shopmill.operators.statistics import table_stats
from shopmill.plans import AS_OF
from shopmill.plans.load_report import report_load
from shopmill.schema import DEPENDENCY_LEVELS, STORED_TABLES, TABLES, Field, Shop, Table
from shopmill.session import map_concurrently, run_concurrently
from shopmill.sources.load_files import read_load_lines
from shopmill.sources.scratch import materialize, new_output_folder, scratch_scope
from shopmill.sources.store import Transaction, Store, open_output_store

QUARANTINE = "load_quarantine"
LEDGER = Table(
    "load_ledger",
    (
        Field("table_name", "string"),
        Field("chunk_id", "bigint"),
        Field("line_count", "bigint"),
        Field("outcome", "string"),
    ),
)

_CURRENT_LOAD_KEY = "bulk load"


def bulk_load_shop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    keyed: bool = False,
    load_id: str | None = None,
    commits_per_table: int = 1,
) -> DataFrame:
    """Overwrite the shop with all chunks that pass validation and return each chunk's outcome.

    Rerunning with the same ``load_id`` resumes an interrupted load from its last commit.
    """
    start_time = time.monotonic()
    store = open_output_store(spark, out_dir)
    lines = read_load_lines(spark, data_dir, keyed, line_ids=False)
    ledger = load_chunks(store, lines, as_of, load_id, commits_per_table)
    report_load(store, "bulk", store.current, start_time)
    return ledger


def bulk_load_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    keyed: bool = False,
) -> DataFrame:
    """Simulate recovery: interrupt a load halfway through its first tables, resume, then rerun it.

    Returns control totals for the loaded tables, which match those of an uninterrupted load.
    """
    lines = read_load_lines(spark, data_dir, keyed, line_ids=False)
    root = out_dir or new_output_folder(spark)
    load_id = uuid.uuid4().hex
    load_chunks(
        Store(spark, root), lines, as_of, load_id, commits_per_table=2, stop_after=1
    )
    for _ in range(2):
        store = Store(spark, root)
        load_chunks(store, lines, as_of, load_id)
    metrics = ("row_count", "distinct_keys", "min_key", "max_key", "money_sum")
    return table_stats(store.current, metrics)


def bulk_load_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    keyed: bool = False,
) -> DataFrame:
    """Overwrite the shop with all valid lines, regardless of chunk, and return each line's outcome.

    Rejected lines, including those that reference a rejected parent, go to ``load_quarantine``.
    """
    lines = read_load_lines(spark, data_dir, keyed)
    return load_lines(open_output_store(spark, out_dir), lines, as_of)


def load_lines(
    store: Store, lines: DataFrame, as_of: datetime, backup: bool = False
) -> DataFrame:
    """Overwrite the shop in one commit with the valid lines from load files or a ``backup``."""

    def load_table(table: Table) -> DataFrame:
        fields = table.backup_fields if backup else table.load_fields
        rows = conform_lines(
            filter_lines_for_table(lines, table), table, fields, escaped=backup
        )
        validated = validate_lines(rows, table, txn)
        loaded = validated.filter(col("outcome") == LOADED)
        txn.replace(table.name, project_to_schema(loaded, table, as_of))
        outcomes = validated.select("arrival", lit(table.name), "outcome", ERRORS)
        return outcomes.toDF("line_id", "table_name", "outcome", ERRORS)

    with store.transaction("load line by line") as txn:
        _reset_load_state(txn)
        outcome_dfs = [
            df
            for level in DEPENDENCY_LEVELS
            for df in map_concurrently(store.spark, load_table, level)
        ]
        # Materialize so Spark knows how few lines are rejected and avoids shuffling the full input.
        rejected = materialize(union_all(outcome_dfs).filter(col("outcome") != LOADED))
        if rejected.isEmpty():
            rejected = rejected.limit(0)
        txn.replace(QUARANTINE, lines.join(rejected, ["line_id", "table_name"]))
    return union_all(outcome_dfs).drop(ERRORS)


def load_chunks(
    store: Store,
    lines: DataFrame,
    as_of: datetime,
    load_id: str | None = None,
    commits_per_table: int = 1,
    stop_after: int | None = None,
    present: Collection[Table] | None = None,
) -> DataFrame:
    """Load chunks in ascending order, each atomically, and return the ledger.

    Each commit writes the rows of a range of chunks, their ``load_ledger`` entries and the lines
    of any rejected chunks to ``load_quarantine``. A call with the same lines and ``load_id`` as the
    store's last load resumes it; any other call truncates the shop tables in its first commit.

    Args:
        commits_per_table: more commits mean less work to repeat after a failure.
        stop_after: the number of commits after which to pause the load.
        present: all tables that have input lines, if known. Saves one input scan on a new load.
    """
    is_new_load = (
        load_id is None or store.current.marks.get(_CURRENT_LOAD_KEY) != load_id
    )
    if not is_new_load:
        lines = _filter_pending_chunks(lines, store.current[LEDGER.name])
    if present is None or not is_new_load:
        present = _tables_with_lines(lines)
    commits = list(islice(_plan_commits(lines, present, commits_per_table), stop_after))
    # A new load with empty input still needs one commit to truncate the shop tables.
    for commit_index, chunk_ranges in enumerate(commits or [[]] * is_new_load):
        with scratch_scope(store.spark), store.transaction("load chunks") as txn:
            if is_new_load and commit_index == 0:
                _reset_load_state(txn)
                txn.create(LEDGER)
                txn.marks[_CURRENT_LOAD_KEY] = load_id
            tasks = [
                partial(_load_chunk_range, txn, *chunk_range, as_of)
                for chunk_range in chunk_ranges
            ]
            txn.apply(_combine_additions(run_concurrently(store.spark, tasks)))
    return store.current[LEDGER.name]


def _reset_load_state(txn: Transaction) -> None:
    txn.truncate(*STORED_TABLES)
    txn.drop(LEDGER.name)
    txn.drop(QUARANTINE)
    txn.marks.pop(_CURRENT_LOAD_KEY, None)


def _filter_pending_chunks(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep chunks above each table's high-water mark. Chunks load in order, so no join is needed."""
    # Safe to collect: one row per stored table.
    for table_name, max_chunk_id in (
        ledger.groupBy("table_name").agg(F.max("chunk_id")).collect()
    ):
        lines = lines.filter(
            (col("table_name") != table_name) | (col("chunk_id") > max_chunk_id)
        )
    return lines


def _tables_with_lines(lines: DataFrame) -> list[Table]:
    names = lines.filter(
        col("table_name").isin([table.name for table in STORED_TABLES])
    ).select("table_name")
    return [TABLES[row[0]] for row in names.distinct().collect()]


def _plan_commits(
    lines: DataFrame, present: Collection[Table], commits_per_table: int
) -> Iterator[list[tuple[Table, DataFrame]]]:
    """Yield the lines for each commit: one chunk range per table in a dependency level."""
    for level in DEPENDENCY_LEVELS:
        tables = [table for table in level if table in present]
        for chunk_ranges in zip_longest(
            *(
                _split_into_chunk_ranges(lines, table, commits_per_table)
                for table in tables
            )
        ):
            yield [
                chunk_range for chunk_range in chunk_ranges if chunk_range is not None
            ]


def _split_into_chunk_ranges(
    lines: DataFrame, table: Table, max_ranges: int
) -> Iterator[tuple[Table, DataFrame]]:
    """Split a table's lines into up to ``max_ranges`` ascending chunk ranges of similar size."""
    remaining = filter_lines_for_table(lines, table)
    chunk_id = col("chunk_id")
    for ranges_left in range(max_ranges, 0, -1):
        if ranges_left < max_ranges and remaining.isEmpty():
            return
        range_lines = remaining
        if ranges_left > 1:
            upper_bound = remaining.agg(
                percentile_approx(chunk_id, 1 / ranges_left)
            ).first()[0]
            range_lines = remaining.filter(chunk_id <= upper_bound)
            remaining = remaining.filter(chunk_id > upper_bound)
        yield table, range_lines


def _load_chunk_range(
    shop: Shop, table: Table, lines: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Validate a chunk range and return the rows to append to its table, ledger and quarantine."""
    rows = conform_lines(lines, table).withColumn("batch", col("line.chunk_id"))
    rows = materialize(rows.drop("line"))
    batch_outcomes = decide_batches(rows, table, shop).replace(
        "clash", "duplicate", "outcome"
    )
    rejected_batches = get_rejected_batches(batch_outcomes)
    rejected_lines = lines.join(
        rejected_batches.withColumnRenamed("batch", "chunk_id"), "chunk_id"
    )
    rejected_lines = conform_lines(
        rejected_lines.select(*lines.columns, "outcome"), table
    )
    ledger_entries = batch_outcomes.select(
        lit(table.name), "batch", "row_count", "outcome"
    )
    return {
        table.name: project_to_schema(
            rows.join(rejected_batches, "batch", "left_anti"), table, as_of
        ),
        LEDGER.name: ledger_entries.toDF(*LEDGER.columns),
        QUARANTINE: rejected_lines.select("line.*", ERRORS),
    }


def _combine_additions(additions: list[dict[str, DataFrame]]) -> Change:
    table_names = {name for addition in additions for name in addition}
    rows_by_table = {
        name: union_all(addition[name] for addition in additions if name in addition)
        for name in table_names
    }
    return Change(append=rows_by_table)
