from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shopmill.change import Change
from shopmill.operators.ordering import get_next_key
from shopmill.operators.statistics import count_rows_by_table
from shopmill.schema import ORDERS, USERS
from shopmill.sources import store as store_module
from shopmill.sources.scratch import materialize, scratch_scope, get_shared_folder
from shopmill.sources.store import ConcurrentWriteError, Store, open_store, read_shop
from tests.support import values, write_shop


def test_previous_versions_remain_readable(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit("first", Change(append={"numbers": spark.range(2)}))
    store.commit("second", Change(append={"numbers": spark.range(5, 6)}))
    store.commit("third", Change(replace={"numbers": spark.range(9, 10)}))
    reopened = Store(spark, out_dir)
    ids_by_version = [
        values(reopened.at_version(version)["numbers"], "id") for version in (1, 2, 3)
    ]
    assert ids_by_version == [[0, 1], [0, 1, 5], [9]]


def test_commit_is_atomic_when_one_table_write_fails(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit("first", Change(replace={"good": spark.range(1)}))
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            "second", Change(replace={"good": spark.range(5), "bad": failing_df})
        )
    for shop in (store.current, read_shop(spark, out_dir)):
        assert list(shop) == ["good"]
        assert shop["good"].count() == 1


def test_stale_writer_raises_concurrent_write_error(spark, out_dir):
    first_writer = Store(spark, out_dir)
    stale_writer = Store(spark, out_dir)
    first_writer.commit("one", Change(replace={"numbers": spark.range(1)}))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit("other", Change(replace={"numbers": spark.range(2)}))
    assert read_shop(spark, out_dir)["numbers"].count() == 1


def test_transaction_fails_after_concurrent_commit_on_same_store(spark, out_dir):
    store = Store(spark, out_dir)
    with pytest.raises(ConcurrentWriteError), store.transaction("slow") as txn:
        store.commit("quick", Change(replace={"quick": spark.range(1)}))
        txn.replace("slow", spark.range(2))
    assert list(store.current) == list(read_shop(spark, out_dir)) == ["quick"]


def test_open_store_reads_incoming_tables_from_current_data_dir(
    spark, tmp_path, out_dir
):
    first_run_dir = write_shop(tmp_path / "monday", users=[{}], signups=[{}])
    second_run_dir = write_shop(tmp_path / "tuesday", signups=[{}, {}])
    open_store(spark, first_run_dir, out_dir).commit("nothing", Change())
    shop = open_store(spark, second_run_dir, out_dir).current
    assert (shop["users"].count(), shop["signups"].count()) == (1, 2)


def test_truncate_cascades_to_dependent_tables_and_resets_keys(
    spark, small_dir, out_dir
):
    with open_store(spark, small_dir, out_dir).transaction("truncate") as txn:
        txn.truncate(USERS)
    shop = read_shop(spark, out_dir)
    assert {name for name, count in count_rows_by_table(shop).items() if count} == {
        "categories",
        "products",
    }
    assert get_next_key(shop, ORDERS) == 1


def test_appends_are_compacted_to_stay_within_folder_limit(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 4)
    store = Store(spark, out_dir)
    for i in range(7):
        store.commit("append", Change(append={"numbers": spark.range(i, i + 1)}))
        assert Store(spark, out_dir).version == i + 1
    assert len(store.current.tables["numbers"].paths) <= 4
    assert values(store.current["numbers"], "id") == list(range(7))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scoped_path.exists()
        assert scoped_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not scoped_path.exists()
    assert unscoped_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///work/shopmill"
