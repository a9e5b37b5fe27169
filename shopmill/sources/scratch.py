"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopmill.session import is_local
from shopmill.sources.files import ManagedFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This library's place in the folder that the session names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may leave the setting out.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shopmill-"))
        folder = context.getCheckpointDir()
    return f"{folder.rstrip('/')}/shopmill"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job that was not given one."""
    folder = f"{get_shared_folder(spark)}/output/{uuid.uuid4().hex}"
    log.info("no output folder was given, so the output goes to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or ``scratch_scope`` ends."""
    folder = _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder.path}/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` to ``path`` or a new scratch path and read it back, using ``spark`` if given.

    This truncates the lineage and freezes values that depend on partitioning. Unlike a checkpoint,
    the result supports column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = spark or df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Intended for long-running jobs."""
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/scratch")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> ManagedFolder:
    folder = ManagedFolder(spark, f"{shared}/scratch")
    folder.remove_at_exit()
    return folder
