import logging
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, udf

from shopmill.change import ChangeRefused
from shopmill.functions import words
from shopmill.operators.statistics import count_rows_by_table
from shopmill.operators.validation import validate
from shopmill.plans import AS_OF, populate
from shopmill.schema import STORED_TABLES
from shopmill.sources import load_files
from shopmill.sources.store import Store, open_store, read_shop
from tests.support import collect_tuples


def test_small_profile_appends_consistent_orders_to_dirty_data(
    spark, awkward_dir, out_dir
):
    orders = populate.populate_small_profile(spark, awkward_dir, out_dir).collect()
    assert all(row.total == row.lines_total == row.amount for row in orders)
    assert {(row.status, row.method, row.ordered_at) for row in orders} == {
        ("PAID", "CARD", AS_OF)
    }
    assert {row.line_count for row in orders} == {1, 2, 3}
    before = read_shop(spark, awkward_dir)
    after = read_shop(spark, out_dir)
    new_departments = set(populate.DEPARTMENTS) - {
        row.name for row in before["categories"].collect()
    }
    added_counts = [
        30,
        len(new_departments),
        60,
        30,
        sum(row.line_count for row in orders),
        30,
    ]
    for table, count in zip(STORED_TABLES, added_counts, strict=True):
        old_rows, rows = collect_tuples(before[table.name]), collect_tuples(
            after[table.name]
        )
        assert rows[: len(old_rows)] == old_rows
        assert [row[0] - old_rows[-1][0] for row in rows[len(old_rows) :]] == list(
            range(1, count + 1)
        )


def test_medium_profile_adds_lines_and_payments_to_existing_and_new_orders(
    spark, small_dir, out_dir
):
    orders = populate.populate_medium_profile(spark, small_dir, out_dir).collect()
    before = read_shop(spark, small_dir)
    after = read_shop(spark, out_dir)
    old_orders = {row.order_id: row for row in before["shop_orders"].collect()}
    old_line_counts = dict(before["order_lines"].groupBy("order_id").count().collect())
    paid_order_ids = {row.order_id for row in before["payments"].collect()}
    totals_by_order = dict(
        after["order_lines"].groupBy("order_id").sum("subtotal").collect()
    )
    assert len(orders) == len(old_orders) + 150
    for row in orders:
        old_row = old_orders.get(row.order_id)
        assert row.is_new == (old_row is None)
        assert row.total == totals_by_order.get(row.order_id, 0)
        assert row.line_count == old_line_counts.get(row.order_id, 0) + 2 * (
            row.is_new or old_row.total == 0
        )
        assert row.payment_added == (
            row.total > 0 and row.order_id not in paid_order_ids
        )
        if row.is_new:
            assert AS_OF - timedelta(100) <= row.ordered_at < AS_OF
        else:
            assert row[:4] == old_row[:4]
    assert validate(after).isEmpty()


def test_large_profile_overwrites_existing_data(spark, small_dir, out_dir):
    store = open_store(spark, small_dir, out_dir)
    populate.populate(store, "large", users=4, as_of=AS_OF + timedelta(hours=15))
    assert set(collect_tuples(store.current["shop_orders"], "ordered_at")) == {(AS_OF,)}
    assert list(count_rows_by_table(store.current).values()) == [4, 50, 4, 40, 20, 20]
    assert collect_tuples(store.current["payments"], "order_id") == [
        (i,) for i in range(1, 21)
    ]


@pytest.mark.parametrize(("users", "tables", "commits"), [(0, 1, 2), (1, 6, 4)])
def test_large_profile_reads_each_input_line_once(
    spark, out_dir, monkeypatch, users, tables, commits
):
    lines_read = spark.sparkContext.accumulator(0)
    original_read = load_files.read_table_files

    @udf("boolean")
    def count_line(_):
        lines_read.add(1)
        return True

    def read_and_count(*args):
        return original_read(*args).filter(count_line("raw_text"))

    monkeypatch.setattr(load_files, "read_table_files", read_and_count)
    store = Store(spark, out_dir)
    assert populate.populate(store, "large", users).report.total_rows == 50 + 22 * users
    assert (
        collect_tuples(store.current["load_ledger"], "outcome")
        == [("loaded",)] * tables
    )
    assert store.version == commits
    assert lines_read.value == 50 + 22 * users


def test_unknown_profile_falls_back_to_small_with_warning(spark, small_dir, caplog):
    profile_names = ["small", "medium", "large", "LARGE"]
    with caplog.at_level(logging.WARNING):
        summaries = collect_tuples(
            populate.populate_by_profile(spark, small_dir, profiles=profile_names)
        )
    line_count = summaries[0][6]
    assert 100 <= line_count <= 300
    assert summaries == [
        ("LARGE", "small", 100, 10, 200, 100, line_count, 100, 510 + line_count),
        ("large", "large", 100, 50, 100, 1000, 500, 500, 2250),
        ("medium", "medium", 100, 20, 250, 150, 300, 150, 970),
        ("small", "small", 100, 10, 200, 100, line_count, 100, 510 + line_count),
    ]
    assert "unknown load profile 'LARGE'" in caplog.text


def test_invalid_rows_are_not_committed(spark, out_dir, monkeypatch):
    monkeypatch.setattr(words, "country", lambda _: lit("x" * 51))
    with pytest.raises(ChangeRefused, match="country"):
        populate.populate(Store(spark, out_dir), "small", users=3)
    assert Store(spark, out_dir).version == 0
