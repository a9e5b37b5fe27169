"""Streaming sources for the shop's tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopmill.schema import Table
from shopmill.sources import files
from shopmill.sources.store import Store

# Limits how much work is reprocessed after a failure, regardless of backlog size.
MAX_FILES_PER_BATCH = 2_000


def read_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files under a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_as_stream(
    store: Store, table: Table, df: DataFrame, batches: int = 3
) -> DataFrame:
    """Replay a table's rows as a stream of about ``batches`` micro-batches, or more if it is large.

    The stream reads from a replay folder in the store. Each call first appends the rows whose keys
    are not there yet, so a restarted job sees the same stream followed by any new rows.
    """
    spark = store.spark
    replay_dir = f"{store.root}/_replays/{table.name}"
    files.make_folder(spark, replay_dir)

    def read_replay_dir() -> DataFrame:
        return spark.read.schema(table.ddl).parquet(
            replay_dir, recursiveFileLookup=True
        )

    if files.list_names(spark, replay_dir):
        df = df.join(read_replay_dir(), table.key, "left_anti")
    if new_row_count := df.count():
        write_id = uuid.uuid4().hex
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(new_row_count / batches)
        )
        writer.parquet(f"{replay_dir}.{write_id}.tmp")
        files.publish(spark, f"{replay_dir}.{write_id}.tmp", f"{replay_dir}/{write_id}")
    files_per_batch = math.ceil(len(read_replay_dir().inputFiles()) / batches)
    return read_stream(
        spark, replay_dir, table, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so every key stays in state."""

    # All duplicates of a key go to one task, so deduplicate before the shuffle to reduce skew.
    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates([key])
