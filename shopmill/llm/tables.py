"""Helpers for reading corpus tables, checkpointing, and joining results back to their source rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from shopmill.sources.scratch import materialize, new_scratch_path, scratch_scope

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_step(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and clean up its upstream shuffle files.

    A long job then only needs disk space for its largest step, and losing an executor forces only
    one step to be recomputed.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, path=path)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete the intermediate checkpoints it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return checkpoint_step(compute(), path)


def document_key() -> Column:
    """Build the join key ``key`` from the id and text hash, since ids may be null or duplicated."""
    # Match the exact type of checkpointed keys so that joins need no cast and can reuse partitioning.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key, text``, dropping all other input columns."""
    return docs.select(document_key(), "text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key, row``, nesting the input columns in the ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any columns of the same name."""
    if not new_columns:
        return df.select("row.*")
    temp_column = f"added_{uuid.uuid4().hex}"
    values = struct(*(value.alias(name) for name, value in new_columns.items()))
    flattened = df.select("row.*", values.alias(temp_column))
    return flattened.withColumns(
        {name: col(temp_column)[name] for name in new_columns}
    ).drop(temp_column)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
