"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopmill.session import is_local, create_literal_df
from shopmill.sources.scratch import materialize, scratch_scope
from shopmill.sources.store import Transaction, Store

# State grows with the number of keys, so use RocksDB to keep it on executor disk, off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Consumer:
    """A stream and the function that applies each of its micro-batches to the store.

    ``apply_batch`` writes to a transaction, which is committed together with the batch id. Spark
    replays the last batch after a failure, and the id is used to skip it if already committed.
    ``name`` identifies the checkpoint, which is stored in ``<store>/_streams/<name>``.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, Transaction], None]

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Runs indefinitely if given an interval such as "1 minute"."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(store.spark):
                # Materializing runs the stateful operators exactly once, as even a replayed batch
                # requires. The rest runs in the store's session, where adaptive execution is on.
                materialized_df = materialize(batch_df, store.spark)
                if batch_id > store.current.marks.get(self._mark, -1):
                    with store.transaction(f"{self.name}, batch {batch_id}") as txn:
                        self.apply_batch(materialized_df, txn)
                        txn.marks[self._mark] = batch_id

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").foreachBatch(commit_batch)
        checkpoint_dir = f"{store.root}/_streams/{self.name}"
        with _stream_start_lock, _use_state_store_defaults(self.stream.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)

    def catch_up(self, store: Store) -> None:
        """Process all available input, then stop. Create empty outputs if there has been none."""
        self.start(store).awaitTermination()
        if self._mark not in store.current.marks:
            empty_df = create_literal_df(store.spark, [], self.stream.schema.toDDL())
            with store.transaction(f"{self.name}, no input") as txn:
                self.apply_batch(empty_df, txn)
                txn.marks[self._mark] = -1

    @property
    def _mark(self) -> str:
        return f"last batch of {self.name}"


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a streaming query copies them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Adaptive execution cannot coalesce state partitions, and 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
