"""Resolve unique-constraint conflicts between batches as if they were committed sequentially.

A *claim* is a unique value that a batch wants to insert. A batch is accepted if no earlier
*accepted* batch claims one of its values: of [A], [A, B] and [B], the first and third are accepted.
A decision can therefore depend on a chain of any length, and a naive loop of joins would need one
pass per link.

1. Drop claims made by only one batch, and deduplicate claims made by the same set of batches.
2. Use joins to accept every batch that is first on all its claims and reject those that conflict
   with it. This fully resolves resent batches. Both steps repeat as long as they halve the
   unresolved claims, until those fit in one task.
3. Split the remainder into connected components of conflicting batches. Each task resolves whole
   components in a single sequential scan.
4. Range-partition any component too large for one task. Batches that depend on an earlier range are
   deferred to the next pass, and every pass resolves at least one range.

Even a very large load usually has few conflicts after step 1. Once at most 2,000 claims are
unresolved, a single SQL expression resolves them, with no further pass and no Python worker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopmill.operators.components import star_edges
from shopmill.operators.joins import join_aggregate, union_all
from shopmill.sources.scratch import materialize

# Claim status: accepted, pending or rejected. A batch's status is the maximum over its claims.
_WINS, _WAITS, _LOSES = range(3)

# Each task holds the claims of its range in memory.
CLAIMS_PER_RANGE = 500_000

# A fold copies its state for every batch, so its claim limit is a range's divided by this factor.
_MAX_FOLD_COST = 250
_FOLD_STATE_SCHEMA = "struct<taken: array<string>, losers: array<bigint>>"


def find_rejected_batches(
    claims: DataFrame, claims_per_range: int = CLAIMS_PER_RANGE
) -> DataFrame:
    """Return the ID of each rejected ``batch``, given distinct, non-null ``batch, claim`` rows."""
    unresolved = _find_conflicting_claims(claims)
    rejected_dfs = []
    previous_count = math.inf
    while (claim_count := unresolved.count()) * _MAX_FOLD_COST > claims_per_range:
        if rejected_dfs and (
            claim_count <= claims_per_range or 2 * claim_count > previous_count
        ):
            return union_all(
                [
                    *rejected_dfs,
                    _resolve_conflict_chains(unresolved, claim_count, claims_per_range),
                ]
            )
        rejected_dfs.append(_rivals_of_sure_winners(unresolved))
        unresolved = _find_conflicting_claims(
            unresolved.join(rejected_dfs[-1], "batch", "left_anti")
        )
        previous_count = claim_count
    return union_all([*rejected_dfs, _resolve_by_fold(unresolved)])


def _resolve_by_fold(claims: DataFrame) -> DataFrame:
    """Return the rejected batches for a small input by folding over the batches in order."""

    def apply_batch(state: Column, batch: Column) -> Column:
        if_rejected = state.withField(
            "losers", array_append(state["losers"], batch["batch"])
        )
        if_accepted = state.withField("taken", concat(state["taken"], batch["claims"]))
        return when(
            arrays_overlap(state["taken"], batch["claims"]), if_rejected
        ).otherwise(if_accepted)

    batch = col("batch").cast("bigint").alias("batch")
    batches = (
        claims.coalesce(1).groupBy(batch).agg(collect_list("claim").alias("claims"))
    )
    sorted_batches = batches.agg(sort_array(collect_list(struct("*"))).alias("batches"))
    initial_state = struct(array(), array()).cast(_FOLD_STATE_SCHEMA)
    rejected_ids = aggregate("batches", initial_state, apply_batch)["losers"]
    return sorted_batches.select(explode(rejected_ids).alias("batch"))


def _resolve_conflict_chains(
    unresolved: DataFrame, claim_count: int, claims_per_range: int
) -> DataFrame:
    """Return the rejected batches among the ``claim_count`` claims the joins left unresolved."""
    if claim_count <= claims_per_range:
        return _resolve_by_component(unresolved.withColumn("component", lit(0)), 1)
    unresolved = _with_components(unresolved)
    is_oversized = col("component_claims") > claims_per_range
    rejected = _resolve_by_component(
        unresolved.filter(~is_oversized), claim_count // claims_per_range + 1
    )
    oversized = unresolved.filter(is_oversized).select("batch", "claim")
    oversized_rejected = (
        []
        if oversized.isEmpty()
        else [_resolve_iteratively(oversized, claims_per_range)]
    )
    return union_all([rejected, *oversized_rejected])


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return ``batch, claim, first_batch``, keeping one claim per set of conflicting batches."""
    claims = claims.select("batch", "claim")
    # Identify a set of batches by its size, its first batch and a 128-bit hash.
    hashes = [
        bit_xor(xxhash64(lit(seed), "batch")).alias(f"hash_{seed}") for seed in range(2)
    ]
    conflicts = (
        claims.groupBy("claim")
        .agg(count("*").alias("rivals"), F.min("batch").alias("first_batch"), *hashes)
        .filter(col("rivals") > 1)
        .groupBy("rivals", "first_batch", "hash_0", "hash_1")
        .agg(F.min("claim").alias("claim"))
    )
    return materialize(
        join_aggregate(claims, conflicts.select("claim", "first_batch"), ["claim"])
    )


def _rivals_of_sure_winners(claims: DataFrame) -> DataFrame:
    """Return the batches that conflict with a batch that is first on all of its claims."""
    later_claims = claims.filter(col("batch") > col("first_batch"))
    undecided = later_claims.select(col("batch").alias("first_batch")).distinct()
    return materialize(
        join_aggregate(later_claims, undecided, ["first_batch"], "left_anti")
        .select("batch")
        .distinct()
    )


def _with_components(claims: DataFrame) -> DataFrame:
    """Add each batch's connected ``component`` and its claim count, ``component_claims``."""
    components = star_edges(claims, "batch", "first_batch").toDF("batch", "component")
    labelled = claims.join(components, "batch", "left")
    labelled = labelled.withColumn("component", coalesce("component", "batch"))
    sizes = labelled.groupBy("component").agg(count("*").alias("component_claims"))
    return materialize(join_aggregate(labelled, sizes, ["component"]))


def _resolve_by_component(claims: DataFrame, num_partitions: int) -> DataFrame:
    """Return the rejected batches, resolving each component within a single partition."""

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (record_batches := list(record_batches)):
            return
        batch_ids, claim_values = pa.concat_batches(record_batches).columns
        encoded = claim_values.dictionary_encode()
        runs = pc.run_end_encode(batch_ids)
        is_taken = np.zeros(len(encoded.dictionary), bool)
        is_rejected = []
        for claim_indices in np.split(
            encoded.indices.to_numpy(), runs.run_ends.to_numpy()[:-1]
        ):
            is_rejected.append(bool(is_taken[claim_indices].any()))
            if not is_rejected[-1]:
                is_taken[claim_indices] = True
        yield pa.record_batch({"batch": runs.values.filter(is_rejected)})

    partitioned = claims.repartition(num_partitions, "component").sortWithinPartitions(
        "batch"
    )
    return partitioned.select(col("batch").cast("bigint"), "claim").mapInArrow(
        resolve_partition, "batch bigint"
    )


def _resolve_iteratively(claims: DataFrame, claims_per_range: int) -> DataFrame:
    rejected_dfs = []
    while True:
        claims = materialize(claims)
        ranges = claims.count() // claims_per_range + 1
        statuses = materialize(_sweep_ranges(claims, ranges))
        accepted, pending, rejected = (
            statuses.filter(col("fate") == status).select("batch")
            for status in (_WINS, _WAITS, _LOSES)
        )
        rejected_dfs.append(rejected)
        if ranges == 1 or pending.isEmpty():
            return union_all(rejected_dfs)
        accepted_claims = claims.join(accepted, "batch", "left_semi").select("claim")
        claims = claims.join(pending, "batch", "left_semi")
        conflicting = materialize(
            claims.join(accepted_claims, "claim", "left_semi")
            .select("batch")
            .distinct()
        )
        rejected_dfs.append(conflicting)
        claims = claims.join(conflicting, "batch", "left_anti")


def _sweep_ranges(claims: DataFrame, ranges: int) -> DataFrame:
    """Return each ``batch`` and its status, ``fate``, using only range-local information.

    A large batch may span several ranges.
    """

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (record_batches := list(record_batches)):
            return
        batch_ids, claim_values, is_first = pa.concat_batches(record_batches).columns
        encoded = claim_values.dictionary_encode()
        runs = pc.run_end_encode(batch_ids)
        claim_statuses = np.full(len(encoded.dictionary), _WAITS, np.int32)
        claim_statuses[encoded.indices.filter(is_first).to_numpy()] = _WINS
        batch_statuses = []
        is_complete = TaskContext.get().partitionId() == 0
        for claim_indices in np.split(
            encoded.indices.to_numpy(), runs.run_ends.to_numpy()[:-1]
        ):
            batch_statuses.append(claim_statuses[claim_indices].max())
            if batch_statuses[-1] != _LOSES:
                # The first batch of a later range may have more claims in the previous range.
                claim_statuses[claim_indices] = (
                    _LOSES if batch_statuses[-1] == _WINS and is_complete else _WAITS
                )
            is_complete = True
        yield pa.record_batch({"batch": runs.values, "fate": np.array(batch_statuses)})

    first_batches = claims.groupBy("claim").agg(F.min("batch").alias("first_batch"))
    is_first = col("batch") == col("first_batch")
    return (
        join_aggregate(claims, first_batches, ["claim"])
        .select(col("batch").cast("bigint"), "claim", is_first.alias("is_first"))
        .repartitionByRange(ranges, "batch", "claim")
        .sortWithinPartitions("batch")
        .mapInArrow(resolve_partition, "batch bigint, fate int")
        .groupBy("batch")
        .agg(F.max("fate").alias("fate"))
    )
