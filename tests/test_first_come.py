import random

import pytest

from shopmill.operators import first_come
from shopmill.session import create_literal_df
from tests.support import values


def rejected_batches_reference(batches: dict[int, set]) -> list[int]:
    claimed, rejected = set(), []
    for batch, claims in sorted(batches.items()):
        if claims & claimed:
            rejected.append(batch)
        else:
            claimed |= claims
    return rejected


def rejected_batches_spark(spark, batches: dict[int, set]) -> list[int]:
    rows = [
        (batch, str(claim)) for batch, claims in batches.items() for claim in claims
    ]
    claims_df = create_literal_df(spark, rows, "batch bigint, claim string")
    return values(
        first_come.find_rejected_batches(claims_df, claims_per_range=len(rows) // 8),
        "batch",
    )


@pytest.mark.parametrize("seed", range(3))
def test_matches_reference_with_large_batch_and_hot_key(spark, seed):
    rng = random.Random(seed)
    batches = {
        i: set(rng.sample(range(900), rng.randint(1, 3))) for i in range(-20, 300)
    }
    for batch in rng.sample(sorted(batches), 100):
        batches[batch].add("hot")
    batches[rng.choice([-20, -19, 150])] = set(range(800, 1200))
    assert rejected_batches_spark(spark, batches) == rejected_batches_reference(batches)


def test_batch_rejected_in_one_range_does_not_block_next_range(spark):
    batches = {1: {"a"}, 2: {"a", "z", *(f"m{i}" for i in range(200))}, 3: {"z"}}
    assert rejected_batches_spark(spark, batches) == [2]


def test_long_conflict_chain_takes_about_one_pass_per_range(spark, monkeypatch):
    passes = []
    original_sweep = first_come._sweep_ranges
    monkeypatch.setattr(
        first_come,
        "_sweep_ranges",
        lambda *args: passes.append(1) or original_sweep(*args),
    )
    batches = {i: {i, i + 1} for i in range(5000)}
    assert rejected_batches_spark(spark, batches) == list(range(1, 5000, 2))
    assert len(passes) <= 10


def test_resent_batches_resolve_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    chunks = [set(range(start, start + 500)) for start in (0, 500, 1000)]
    resent = [chunks[0], chunks[2] - {1000}, chunks[0] | {"new"}, {"new"}]
    batches = dict(enumerate(chunks + resent))
    assert rejected_batches_spark(spark, batches) == [3, 4, 5]


def test_short_conflict_chains_resolve_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    batches = {i: {i, i + 50} for i in range(200)}
    assert rejected_batches_spark(spark, batches) == rejected_batches_reference(batches)


@pytest.mark.parametrize("size", [0, 1, 600])
def test_small_conflict_sets_of_any_depth_skip_iteration_and_python_udf(
    spark, monkeypatch, size
):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    monkeypatch.setattr(first_come, "_rivals_of_sure_winners", None)
    rng = random.Random(size)
    batches = {i - 20: {i, i + 1, rng.randrange(5 * size)} for i in range(size)}
    rows = [
        (batch, str(claim)) for batch, claims in batches.items() for claim in claims
    ]
    claims_df = create_literal_df(spark, rows, "batch bigint, claim string")
    assert values(
        first_come.find_rejected_batches(claims_df), "batch"
    ) == rejected_batches_reference(batches)


def test_independent_conflict_chains_resolve_in_one_sweep(spark, monkeypatch):
    monkeypatch.setattr(first_come, "_sweep_ranges", None)
    batches = {i: {i, i + 20} for i in range(400)}
    assert rejected_batches_spark(spark, batches) == rejected_batches_reference(batches)
