import math
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopmill.operators import sales, sampling
from shopmill.operators.clustering import LOOKUP_COLUMNS, layout_stats
from shopmill.plans import changes, insights, layout, reports
from shopmill.sources.store import Store, read_shop
from tests.support import query_result, columns, make_shop, collect_tuples, values


def test_reinitializing_store_preserves_existing_data(spark, small_dir, out_dir):
    layout.init_shop_store(spark, small_dir, out_dir)
    restocked = collect_tuples(changes.restock(spark, out_dir, out_dir))
    layout.init_shop_store(spark, small_dir, out_dir)
    store = Store(spark, out_dir)
    assert store.version == 2
    assert collect_tuples(store.current["products"]) == restocked
    assert all(out_dir in file for file in store.current["users"].inputFiles())


def test_clustered_tables_are_complete_with_non_overlapping_files(
    spark, awkward_dir, out_dir
):
    stats = layout.write_clustered(spark, awkward_dir, out_dir, file_count=5)
    shop = read_shop(spark, awkward_dir)
    clustered = read_shop(spark, out_dir)
    expected = []
    for table, column in LOOKUP_COLUMNS:
        assert collect_tuples(clustered[f"{table.name}_by_{column}"]) == collect_tuples(
            shop[table.name]
        )
        keys = values(shop[table.name], column)
        counts = (len(keys), len({*keys} - {None}), keys.count(None))
        expected.append((table.name, column, *counts, 5, 0))
    assert collect_tuples(stats) == sorted(expected)


def test_layout_stats_counts_overlapping_file_pairs(spark, tmp_path):
    file_ranges = [
        (1, 5),
        (5, 9),
        (5, 5),
        (5, 5),
        (3, 3),
        (2, 7),
        (1, 5),
        (9, 12),
        (0, 20),
    ]
    for index, bounds in enumerate([*file_ranges, (None, None)]):
        pq.write_table(
            pa.table({"x": pa.array(bounds, pa.int64())}), tmp_path / f"{index}.parquet"
        )
    expected_overlaps = sum(
        a[0] < b[1] and b[0] < a[1] for a, b in combinations(file_ranges, 2)
    )
    stats = layout_stats(spark.read.parquet(str(tmp_path)), "x").first()
    assert (stats.file_count, stats.overlapping_pairs) == (10, expected_overlaps)


def test_sample_contains_exactly_the_rows_related_to_sampled_users(
    spark, sample_dir, out_dir
):
    sampled_users = layout.sample_shop_subset(spark, sample_dir, out_dir)
    assert abs(sampled_users.count() - 100) <= 5 * math.sqrt(100)
    source_counts_sql = """
        SELECT user_id,
               count(DISTINCT order_id), count(DISTINCT line_id), count(DISTINCT payment_id)
        FROM result LEFT JOIN shop_orders USING (user_id)
        LEFT JOIN order_lines USING (order_id) LEFT JOIN payments USING (order_id)
        GROUP BY ALL ORDER BY user_id"""
    assert collect_tuples(sampled_users) == query_result(
        sample_dir, sampled_users, source_counts_sql
    )
    sample = read_shop(spark, out_dir)
    assert sample["shop_orders"].count() == sum(values(sampled_users, "order_count"))
    for child, parent, key in (
        ("order_lines", "products", "product_id"),
        ("products", "categories", "category_id"),
    ):
        assert set(values(sample[parent], key)) == set(values(sample[child], key)) - {
            None
        }


def test_find_missing_parents_ignores_keys_absent_from_source(spark):
    orders = [{"user_id": 1}, {"user_id": 99}]
    shop = make_shop(spark, users=[{}], shop_orders=orders)
    missing_parents = sampling.find_missing_parents(
        make_shop(spark, shop_orders=orders), shop
    )
    assert collect_tuples(missing_parents) == [("users", 1)]


def test_sales_fact_is_partitioned_by_month_and_idempotent(spark, awkward_dir, out_dir):
    first, second = (
        insights.build_sales_fact(spark, awkward_dir, out_dir) for _ in range(2)
    )
    assert collect_tuples(first) == collect_tuples(second)
    partition_dirs = {Path(file).parent.name for file in second.inputFiles()}
    months = {
        month or "__HIVE_DEFAULT_PARTITION__" for month in values(second, "order_month")
    }
    assert partition_dirs == {f"order_month={month}" for month in months}


def test_sales_fact_reports_first_broken_reference_with_null_and_duplicate_keys(spark):
    shop = make_shop(
        spark,
        users=[{}],
        categories=[{}],
        products=columns(category_id=[1, None]),
        shop_orders=columns(order_id=[1, 2, 2, None], user_id=[1, None, 9, 1]),
        order_lines=columns(
            order_id=[None, 9, 2, 1, 1, 1], product_id=[1, 9, 9, None, 2, 1]
        ),
    )
    assert collect_tuples(sales.sales_fact(shop), "line_id", "broken_link") == [
        (1, "order"),
        (2, "order"),
        (3, "user"),
        (3, "user"),
        (4, "product"),
        (5, "category"),
        (6, None),
    ]


def test_empty_report_preserves_schema_on_disk(spark, empty_dir, out_dir):
    reports.publish_report_pack(spark, empty_dir, out_dir)
    report_pack = read_shop(spark, out_dir)
    assert len(report_pack) == 10
    written_df = spark.read.parquet(*report_pack.tables["category_revenue"].paths)
    assert written_df.columns == ["category", "revenue"]
