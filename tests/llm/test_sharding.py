from collections import Counter

import pytest
from pyspark.sql.functions import col

from shopmill import cli
from shopmill.llm import jobs
from shopmill.llm.__main__ import main
from shopmill.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)


def test_table_size_is_prime_and_equal_weight_shards_differ_by_at_most_one_slot():
    slot_counts = Counter(ShardTable.build(7, slots=1_000).owners)
    assert slot_counts.total() == 1_009
    assert sorted(slot_counts) == list(range(7))
    assert max(slot_counts.values()) - min(slot_counts.values()) == 1


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(ShardTable.build({3: 1, 8: 2, 9: 5}, slots=809).owners)
    assert slot_counts == pytest.approx({3: 809 / 8, 8: 809 / 4, 9: 809 * 5 / 8}, abs=1)


def test_adding_or_removing_one_shard_reassigns_few_slots():
    table = ShardTable.build(50)
    reduced_table = ShardTable.build({shard: 1 for shard in range(50) if shard != 17})
    assert 1 / 51 <= table.share_moved_by(reduced_table) < 1.5 / 50
    assert 1 / 52 <= table.share_moved_by(ShardTable.build(51)) < 1.5 / 50


@pytest.mark.parametrize("arguments", [(0,), ({1: 0},), (10, 5), (2, 1 << 30)])
def test_rejects_invalid_table_arguments(arguments):
    with pytest.raises(ValueError):
        ShardTable.build(*arguments)


def test_assigns_every_row_to_a_shard_by_key(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, "same id"),
        (None, "a"),
        (None, "a"),
        (None, "b"),
    ]
    table = ShardTable.build(5, slots=101)
    sharded_rows = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard"), table
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(
        row.shard == table.owners[row.slot] and row.row == "mine"
        for row in sharded_rows
    )
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {row[0] for row in rows}
    )
    assert assign_shards(documents(spark, []), table).isEmpty()


def test_distributes_rows_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(0, 1_600_000, 16), ShardTable.build(16), key="id"
    )
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    shard_sizes = [
        row["count"] for row in sharded_df.groupBy("shard").count().collect()
    ]
    assert shard_sizes == pytest.approx([100_000 / 16] * 16, rel=0.05)


def test_write_shards_round_trips(spark, out_dir):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    table = ShardTable.build(3, slots=31)
    write_shards(docs_df, table, out_dir)
    assert collect_multiset(spark.read.parquet(out_dir)) == collect_multiset(
        assign_shards(docs_df, table)
    )


def test_job_shards_all_documents_and_reassigns_few_on_scale_out(spark, sample_dir):
    sharded_df = jobs.shard_documents(spark, sample_dir)
    assert (
        sharded_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert sharded_df.filter(col("shard") != col("shard_after_growth")).count() < 30


def test_job_runs_from_cli(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    assert main(["shard_documents", small_dir, "--shards", "3", "--save", out_dir]) == 0
    assert set(collect_multiset(spark.read.parquet(out_dir), "shard")) == {
        (0,),
        (1,),
        (2,),
    }
