import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from shopmill.operators.baskets import products_bought_together
from shopmill.operators.components import connected_components
from shopmill.session import create_literal_df
from tests.support import collect_tuples


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 1), (3, 6), (1, 4), (4, 3)])
def test_pair_counts_are_exact_for_any_block_size(spark, min_shared, block_size):
    rng = random.Random(block_size)
    sizes = [1, 2, 3, 5, 8, 8, 25]
    baskets = [sorted(rng.sample(range(40), rng.choice(sizes))) for _ in range(50)]
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    rows += [*rows[:30], (None, 1), (1, None)]
    shop = {
        "order_lines": create_literal_df(
            spark, rows, "order_id bigint, product_id bigint"
        )
    }
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    pairs_df = products_bought_together(shop, min_shared, block_size)
    assert (
        collect_tuples(pairs_df, "product_a", "product_b", "shared_orders") == expected
    )


def test_two_large_orders_are_counted_without_pair_explosion(spark):
    products_df = spark.range(100_000).toDF("product_id")
    order_ids = array(lit(-1), lit(-2), floor(col("product_id") / 2))
    shop = {"order_lines": products_df.withColumn("order_id", explode(order_ids))}
    counts_df = products_bought_together(shop).groupBy("shared_orders").count()
    assert collect_tuples(counts_df) == [(3, 50_000)]


def test_pair_counts_are_exact_for_four_large_overlapping_orders(spark):
    baskets = [range(start, start + 600) for start in (0, 200, 400, 500)]
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    shop = {
        "order_lines": create_literal_df(
            spark, rows, "order_id bigint, product_id bigint"
        )
    }
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    pairs_df = products_bought_together(shop)
    assert (
        collect_tuples(pairs_df, "product_a", "product_b", "shared_orders") == expected
    )


def test_connected_components_handles_long_paths_hubs_and_cycles(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = list(zip(path, path[1:], strict=False))
    edges += [(1999, leaf) for leaf in range(1000, 1100)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    result_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    components = [range(300), [*range(1000, 1100), 1999], range(2000, 2003)]
    assert collect_tuples(result_df) == [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
