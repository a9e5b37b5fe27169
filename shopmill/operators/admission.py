"""Batch-level and row-level validation of conformed rows before they are loaded into a table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shopmill.functions.rules import first_matching_label
from shopmill.operators.conform import ERRORS, is_valid, with_foreign_key_errors
from shopmill.operators.first_come import find_rejected_batches
from shopmill.operators.joins import flag_matches, join_aggregate
from shopmill.operators.key_entries import (
    PARENT,
    REFERENCE,
    entry,
    explode_entries,
    get_unique_entries,
    find_suspect_entries,
)
from shopmill.schema import Shop, Table
from shopmill.session import run_concurrently
from shopmill.sources.scratch import materialize

LOADED = "loaded"


def decide_batches(rows: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Return ``batch, row_count, outcome`` for conformed rows with a ``batch`` column.

    Batches are evaluated in ascending order and load atomically. The outcome is the first match:

    - ``bad_row``: a row has a validation error;
    - ``orphan``: a foreign key has no parent row in the shop;
    - ``duplicate``: a primary key or unique value is repeated in the batch, or is already stored;
    - ``clash``: such a value conflicts with an earlier accepted batch;
    - ``loaded``.
    """
    checks = [
        partial(check, rows, table, shop)
        for check in (_validate_batches_independently, _find_candidate_duplicates)
    ]
    batches, candidate_duplicates = run_concurrently(rows.sparkSession, checks)
    if candidate_duplicates is None:
        return batches
    batches = _mark_rejected(
        batches, _batches_with_duplicates(candidate_duplicates), "duplicate"
    )
    candidate_conflicts = candidate_duplicates.join(
        batches.filter(col("outcome") == LOADED), "batch", "left_semi"
    )
    return _mark_rejected(
        batches, find_rejected_batches(candidate_conflicts.drop("copies")), "clash"
    )


def get_rejected_batches(batch_outcomes: DataFrame) -> DataFrame:
    """Return ``batch, outcome`` for the rejected batches.

    If there are none, ``limit(0)`` marks the plan as empty so Spark can eliminate joins with it.
    """
    rejected = batch_outcomes.filter(col("outcome") != LOADED).select(
        "batch", "outcome"
    )
    return rejected.limit(0) if rejected.isEmpty() else materialize(rejected)


def validate_lines(conformed_lines: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Run ``validate_rows`` on load lines, using ``line_id`` as the ``arrival`` order."""
    rows = conformed_lines.withColumn("arrival", col("line.line_id")).drop("line")
    return validate_rows(rows, table, shop)


def validate_rows(rows: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Add an ``outcome`` to conformed, keyed rows that are to be loaded into an empty table.

    Rows must have a unique ``arrival``. The outcome is the first match of ``bad_row``, ``orphan``,
    ``duplicate_key``, ``duplicate_value`` and ``loaded``. Among the rows that reach a duplicate
    check, the earliest arrival passes.

    Full rows are materialized once. Key constraints are checked on their own columns and only the
    violations are joined back, so the full rows are not shuffled unless there are many violations.
    """
    rows = materialize(rows)
    key_columns = {
        "arrival",
        *(field.name for field in (*table.unique_fields, *table.references)),
    }
    keys = rows.filter(is_valid()).select(
        [name for name in rows.columns if name in key_columns]
    )
    candidates = _find_candidate_violations(keys, table, shop)
    outcome = lit(LOADED)
    if candidates is not None:
        rows = join_aggregate(
            rows, _find_key_violations(candidates, table, shop), keys.columns, "left"
        )
        outcome = coalesce("outcome", outcome)
    return rows.withColumn("outcome", when(is_valid(), outcome).otherwise("bad_row"))


def _find_candidate_violations(
    rows: DataFrame, table: Table, shop: Shop
) -> DataFrame | None:
    """Return rows that may violate a foreign key or unique constraint, or ``None`` if none can."""
    unique_fields = [
        field for field in table.unique_fields if field.name in rows.columns
    ]
    foreign_keys = [field for field in table.references if field.name in rows.columns]
    row_entries = [
        *(entry(table.name, field, col(field.name)) for field in unique_fields),
        *(
            entry(field.parent, field, col(field.name), REFERENCE)
            for field in foreign_keys
        ),
    ]
    entries = explode_entries(rows, row_entries, *rows.columns)
    for field in foreign_keys:
        parent_key = entry(field.parent, field, col(field.name), PARENT)
        parent_entries = explode_entries(shop[field.parent], [parent_key])
        entries = entries.unionByName(parent_entries, allowMissingColumns=True)
    candidates = find_suspect_entries(entries)
    if candidates is None:
        return None
    return candidates.filter(col("role") != PARENT).select(rows.columns).distinct()


def _find_key_violations(rows: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Return the distinct orphans and later duplicates among valid rows, with their ``outcome``."""
    orphan_outcome = when(col("missing").isNotNull(), "orphan")
    rows = with_foreign_key_errors(rows, table, shop, "missing").withColumn(
        "outcome", orphan_outcome
    )
    rows = materialize(rows.drop("missing"))
    for column in (
        field.name for field in table.unique_fields if field.name in rows.columns
    ):
        label = "duplicate_key" if column == table.key else "duplicate_value"
        duplicates = materialize(
            rows.filter(col("outcome").isNull() & col(column).isNotNull())
            .groupBy(column)
            .agg(F.min("arrival").alias("first_arrival"), count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        duplicate_outcome = when(col("arrival") > col("first_arrival"), label)
        rows = (
            rows.join(duplicates, column, "left")
            .withColumn("outcome", coalesce("outcome", duplicate_outcome))
            .drop("first_arrival")
        )
    return materialize(rows.dropna(subset="outcome").distinct())


def _validate_batches_independently(
    rows: DataFrame, table: Table, shop: Shop
) -> DataFrame:
    """Return ``batch, row_count, outcome`` from the checks that need no cross-batch comparison."""
    error_conditions = {
        "bad_row": count(ERRORS) > 0,
        "orphan": count("missing_parents") > 0,
    }
    return materialize(
        with_foreign_key_errors(rows, table, shop, "missing_parents")
        .groupBy("batch")
        .agg(
            count("*").alias("row_count"),
            first_matching_label(error_conditions, LOADED).alias("outcome"),
        )
    )


def _find_candidate_duplicates(
    rows: DataFrame, table: Table, shop: Shop
) -> DataFrame | None:
    """Return ``batch, claim, copies`` for possible duplicates. Stored values have a null batch."""
    unique_columns = [
        field.name for field in table.unique_fields if field.name in rows.columns
    ]
    if not unique_columns:
        return None
    incoming = rows.filter(is_valid()).select("batch", *unique_columns)
    combined = incoming.unionByName(
        shop[table.name].select(unique_columns), allowMissingColumns=True
    )
    candidates = find_suspect_entries(get_unique_entries(combined, table, "batch"))
    if candidates is None:
        return None
    return materialize(
        candidates.groupBy("batch", "claim").agg(count("*").alias("copies"))
    )


def _batches_with_duplicates(candidates: DataFrame) -> DataFrame:
    """Return batches that repeat a unique value or contain one that is already stored."""
    incoming = candidates.dropna(subset="batch")
    stored = candidates.filter(col("batch").isNull())
    already_stored = incoming.join(stored, "claim", "left_semi")
    return (
        already_stored.unionByName(incoming.filter(col("copies") > 1))
        .select("batch")
        .distinct()
    )


def _mark_rejected(
    batches: DataFrame, failed_batches: DataFrame, reason: str
) -> DataFrame:
    """Set the outcome of ``failed_batches`` to ``reason``, unless they are already rejected."""
    outcome = col("outcome")
    new_outcome = when(col("offends") & (outcome == LOADED), reason).otherwise(outcome)
    flagged = flag_matches(batches, failed_batches, "batch", "offends")
    return materialize(flagged.withColumn("outcome", new_outcome).drop("offends"))
