"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
take turns claiming their next unassigned slot (Eisenbud et al., "Maglev", 2016). Slot counts of
equally weighted shards differ by at most one, and adding or removing a shard reassigns few other
rows. Assigning a row takes one hash and one lookup in the broadcast table, with no shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from shopmill.llm.tables import unwrap_rows
from shopmill.session import create_literal_df

# Caps the size of the broadcast table, which takes 8 bytes per slot regardless of data size.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table, where ``owners[slot]`` is the shard for rows that hash to ``slot``."""

    owners: tuple[int, ...]
    seed: int = 0

    @classmethod
    def build(
        cls, shards: int | Mapping[int, float], slots: int = 65_537, seed: int = 0
    ) -> ShardTable:
        """Build a table from a count of equally weighted shards or a shard-to-weight mapping.

        ``slots`` is rounded up to a prime. With 100 slots per shard, each shard's share is within
        1% of its weight. Keep ``slots`` and ``seed`` fixed when changing the shards, or nearly all
        rows will be reassigned.
        """
        weights = (
            dict.fromkeys(range(shards), 1.0)
            if isinstance(shards, int)
            else dict(shards)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "there must be at least one shard, and every weight must be positive"
            )
        if not len(weights) <= slots <= MAX_SLOTS:
            raise ValueError(
                f"slots must lie between the number of shards and {MAX_SLOTS}"
            )
        table_size = next(n for n in count(max(slots, 2)) if _is_prime(n))
        probe_sequences = {
            shard: _probe_sequence(shard, table_size, seed) for shard in weights
        }
        heap = [(1 / weight, shard, 1) for shard, weight in weights.items()]
        heapq.heapify(heap)
        owners: dict[int, int] = {}
        while len(owners) < table_size:
            _, shard, slot_count = heap[0]
            owners[
                next(slot for slot in probe_sequences[shard] if slot not in owners)
            ] = shard
            heapq.heapreplace(
                heap, ((slot_count + 1) / weights[shard], shard, slot_count + 1)
            )
        return cls(tuple(owners[slot] for slot in range(table_size)), seed)

    def share_moved_by(self, other: ShardTable) -> float:
        """Return the expected fraction of rows reassigned if ``other`` replaces this table."""
        if (len(self.owners), self.seed) != (len(other.owners), other.seed):
            raise ValueError("only tables with the same slots and seed can be compared")
        num_reassigned = sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        )
        return num_reassigned / len(self.owners)


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key cast to a string, so rows with equal keys share a shard, as
    do all rows with a null key. Other columns pass through, and an empty input stays empty.
    """
    lookup_df = create_literal_df(
        df.sparkSession, enumerate(table.owners), "slot int, shard int"
    )
    slot = pmod(xxhash64(lit(table.seed), col(key).cast("string")), len(table.owners))
    hashed_df = df.select(struct("*").alias("row"), slot.cast("int").alias("slot"))
    sharded_df = hashed_df.join(broadcast(lookup_df), "slot", "left")
    return unwrap_rows(sharded_df, slot=col("slot"), shard=col("shard"))


def write_shards(
    df: DataFrame, table: ShardTable, output_dir: str, key: str = "doc_id"
) -> None:
    """Write rows as Parquet to a new directory, with one ``shard=N`` partition per shard.

    Large shards are split across multiple tasks, so a skewed key does not cause stragglers.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _probe_sequence(shard: int, table_size: int, seed: int) -> Iterator[int]:
    """Yield every slot once. The table size is prime, so any step size covers all slots."""
    start, step = divmod(
        xxhash.xxh3_128_intdigest(f"{seed}:{shard}".encode()), table_size - 1
    )
    start %= table_size
    return ((start + i * (step + 1)) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
