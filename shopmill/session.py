"""Spark session helpers: recommended configuration, literal DataFrames and concurrent jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and streams run the same query plans repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shopmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with ``SPARK_CONF``, leaving memory and shuffle partitions to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_keys_df(
    spark: SparkSession, column_name: str, keys: Iterable[int]
) -> DataFrame:
    """Create a single-column DataFrame from a small collection of keys."""
    return create_literal_df(spark, [(key,) for key in keys], f"{column_name} bigint")


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a few callables in one thread each, so their Spark jobs share the cluster."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(contextvars.copy_context().run), task
            )
            for task in tasks
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small collection of items using ``run_concurrently``."""
    return run_concurrently(spark, [partial(func, item) for item in items])
