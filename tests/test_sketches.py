"""Compare sketch-based approximations with exact results."""

import pytest
from pyspark.sql.functions import col, lit, when

from shopmill.operators import sketches
from shopmill.plans import insights
from tests.support import query_result, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_tolerance_for_every_group(spark, folder):
    comparison_sql = """
        SELECT exact, buyers FROM (
            SELECT category_id, month, count(DISTINCT user_id) AS exact
            FROM (SELECT *, date_trunc('month', ordered_at)::DATE AS month FROM shop_orders)
            JOIN order_lines USING (order_id) JOIN products USING (product_id)
            WHERE user_id IS NOT NULL AND month IS NOT NULL AND category_id IS NOT NULL
            GROUP BY category_id, ROLLUP (month)
        ) t
        FULL JOIN result r
          ON t.category_id = r.category_id AND month IS NOT DISTINCT FROM order_month"""
    groups = query_result(
        folder, insights.approx_distinct_buyers(spark, folder), comparison_sql
    )
    assert groups and all(
        abs(exact - estimate) <= 0.03 * exact for exact, estimate in groups
    )


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, folder):
    comparison_sql = """
        SELECT order_count, [p50, p90, p99], list(total ORDER BY total)
        FROM shop_orders o LEFT JOIN result r ON o.status IS NOT DISTINCT FROM r.status
        WHERE total IS NOT NULL GROUP BY o.status, order_count, p50, p90, p99"""
    groups = query_result(
        folder, insights.approx_order_total_quantiles(spark, folder), comparison_sql
    )
    for count, estimates, totals in groups:
        assert count == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, total in enumerate(totals, start=1) if total == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approx_best_sellers_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    bucket = col("id") % 1000
    product_id = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(col("id"))
    )
    non_null_df = spark.range(400_000, numPartitions=3).select(
        product_id.alias("product_id")
    )
    lines_df = non_null_df.union(spark.range(400_000).select(lit(None)))
    estimates = dict(
        collect_tuples(sketches.approx_best_sellers({"order_lines": lines_df}))
    )
    assert estimates == pytest.approx({-1: 133_200, -2: 2_000}, abs=200)
