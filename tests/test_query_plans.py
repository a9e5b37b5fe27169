"""Check physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from shopmill.operators.joins import join_aggregate
from shopmill.operators.sales import monthly_category_revenue, sales_fact
from shopmill.plans import insights, load_text, quality, reports, synthetic
from shopmill.sources.store import read_shop
from tests.support import columns, make_shop, settings, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

READ_ONLY_JOBS = [
    reports.sales_detail,
    reports.products_above_category_avg,
    reports.category_revenue,
    reports.latest_order_per_user,
    reports.users_without_orders,
    reports.vip_customers,
    reports.top_priced_per_category,
    reports.stock_lookup,
    quality.check_fits,
    quality.check_unique,
    quality.check_references,
    load_text.conform_order_lines,
    synthetic.generate_orders,
    insights.reconcile_orders,
    insights.monthly_category_revenue,
    insights.customer_summary,
    insights.cohort_retention,
    insights.stock_cover,
    insights.products_bought_together,
    insights.approx_distinct_buyers,
    insights.approx_best_sellers,
]


def get_query_plan(df, capsys, mode="simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, small_dir, capsys, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(job(spark, small_dir), capsys)
    assert not re.findall("Cartesian|Broadcast|SinglePartition|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(reports.sales_detail(spark, small_dir), capsys, "formatted")
    assert "EqualTo(status,DELIVERED)" in plan
    assert "ReadSchema: struct<user_id:bigint,name:string>" in plan
    plan = get_query_plan(insights.stock_cover(spark, small_dir), capsys, "formatted")
    assert "GreaterThanOrEqual(ordered_at,2024-09-23" in plan


def test_input_line_is_split_only_once(spark, small_dir, capsys):
    assert (
        get_query_plan(load_text.conform_products(spark, small_dir), capsys).count(
            "split("
        )
        == 1
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(150_000, numPartitions=8).select(
        key.alias("key"), rand(0).alias("load")
    )
    low_threshold_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, low_threshold_conf):
        joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
        aggregated = joined.agg(F.max("count"), F.sum("load"))
        assert aggregated.collect()[0][0] == 50_000
    assert "skew=true" in get_query_plan(aggregated, capsys)


def test_skewed_order_is_partitioned_by_block_regardless_of_session_config(
    spark, small_dir, capsys
):
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": False},
    ):
        plan = get_query_plan(
            insights.products_bought_together(spark, small_dir), capsys
        )
    collect_list_inputs = re.findall(
        r"partial_collect_list\(product_id.*\n.*?- (.*)", plan
    )
    assert collect_list_inputs
    assert all(
        re.match(r"Exchange hashpartitioning\(order_id\S+ block#", node)
        for node in collect_list_inputs
    )


@pytest.mark.parametrize("millions", [10, 40])
def test_order_aggregation_partition_count_scales_with_input_size(
    spark, capsys, millions
):
    lines = spark.range(millions * 1_000_000).selectExpr(
        "id line_id",
        "id div 3 order_id",
        "id % 7 product_id",
        "1 quantity",
        "2.50 subtotal",
    )
    shop = make_shop(spark, products=[{}], shop_orders=[{}]) | {"order_lines": lines}
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(monthly_category_revenue(shop), capsys)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(order_id.* (\d+)\)", plan
    )
    assert min(map(int, partition_counts)) >= 4 * millions


def test_order_split_across_partial_aggregates_is_counted_once(spark):
    shop = make_shop(
        spark,
        categories=[{"name": "Mugs"}],
        products=columns(category_id=[1, None]),
        shop_orders=[{}],
        order_lines=[
            {"line_id": i * 5_000, "order_id": 1, "product_id": 1 + i % 2}
            for i in range(40)
        ],
    )
    assert collect_tuples(monthly_category_revenue(shop).drop("order_month")) == [
        ("all", None, 400, 40, 1),
        ("category", "Mugs", 200, 20, 1),
        ("category", None, 200, 20, 1),
        ("month", None, 400, 40, 1),
        ("month_category", "Mugs", 200, 20, 1),
        ("month_category", None, 200, 20, 1),
    ]


def test_sales_fact_shuffles_order_month_instead_of_timestamp(spark, small_dir, capsys):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(
            sales_fact(read_shop(spark, small_dir)), capsys, "formatted"
        )
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "order_month" in shuffle_inputs
    assert "ordered_at" not in shuffle_inputs
    assert "Broadcast" not in plan
