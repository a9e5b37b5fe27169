"""Market basket analysis: exact product co-occurrence counts for orders of any size.

Generating every pair in an order is quadratic in the order's size. Three steps limit that cost:

1. Support pruning: a product in fewer than k (``min_shared``) orders cannot be in a frequent pair
   and is dropped.
2. Prefix filtering: two products that share k orders also share one that is not among the k - 1
   largest of either. Each product's k - 1 largest orders above the block size are therefore pruned
   from pair generation and only looked up for candidate pairs found elsewhere. Even an order
   holding a third of all lines then generates no pairs. See Chaudhuri et al., "A Primitive
   Operator for Similarity Joins in Data Cleaning" (2006).
3. Blocking: the rest of a large order is split into blocks, and block pairs are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopmill.operators.components import connected_components
from shopmill.schema import Shop
from shopmill.sources.scratch import materialize

# Orders with more products than this are treated as large. The value does not affect results.
BLOCK_SIZE = 64

_PAIR_KEY = ["product_a", "product_b"]


def products_bought_together(
    shop: Shop, min_shared: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_shared`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    pairs = _frequent_pairs(shop["order_lines"], min_shared, block_size)
    shared_orders = col("shared_orders").cast("double")
    orders_a = col("orders_a").cast("double")
    lift = shared_orders * col("all_orders") / (orders_a * col("orders_b"))
    return pairs.select(
        *_PAIR_KEY, "shared_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def product_families(shop: Shop, min_shared: int = 3, min_lift: int = 5) -> DataFrame:
    """Return ``product_id, family_id, family_size`` for connected components of high-lift pairs."""
    shared_orders, orders_a = (
        col(name).cast("decimal(19,0)") for name in ("shared_orders", "orders_a")
    )
    edges = _frequent_pairs(
        shop["order_lines"], min_shared, BLOCK_SIZE, min_lift
    ).filter(shared_orders * col("all_orders") >= orders_a * col("orders_b") * min_lift)
    return connected_components(edges, *_PAIR_KEY).select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        col("size").alias("family_size"),
    )


def _frequent_pairs(
    lines: DataFrame, min_shared: int, block_size: int, min_lift: int = 0
) -> DataFrame:
    items = materialize(lines.select("order_id", "product_id").dropna().distinct())
    order_sizes = materialize(items.groupBy("order_id").agg(count("*").alias("size")))
    large_orders = materialize(order_sizes.filter(col("size") > block_size))
    large_order_items = materialize(items.join(large_orders, "order_id"))
    order_count = order_sizes.count()
    # A pair's lift is at most the total order count divided by either product's order count.
    can_reach_lift = col("orders") * min_lift <= order_count
    products = materialize(
        _frequent_products(items, large_order_items, min_shared).filter(can_reach_lift)
    )
    prefix_items = (
        items.join(products, "product_id")
        .filter(~array_contains("aside.order_id", col("order_id")))
        .join(large_orders, "order_id", "left")
    )
    candidates = _count_pairs(prefix_items, block_size)
    for side in "ab":
        product_stats = products.toDF(
            f"product_{side}", f"orders_{side}", f"aside_{side}"
        )
        candidates = candidates.join(product_stats, f"product_{side}")
    return (
        _add_pruned_order_counts(candidates, large_order_items, min_shared)
        .filter(col("shared_orders") >= min_shared)
        .withColumn("all_orders", lit(order_count).cast("bigint"))
    )


def _frequent_products(
    items: DataFrame, large_order_items: DataFrame, min_shared: int
) -> DataFrame:
    """Return ``product_id, orders, aside``; ``aside`` lists the pruned orders, smallest first."""
    largest_first = Window.partitionBy("product_id").orderBy(
        desc("size"), desc("order_id")
    )
    pruned_orders = (
        large_order_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_shared)
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("size", "order_id"))).alias("aside"))
    )
    return (
        items.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_shared)
        .join(pruned_orders, "product_id", "left")
        .select("product_id", "orders", coalesce("aside", array()).alias("aside"))
    )


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences as ``product_a, product_b, paired``.

    In ``items``, ``size`` is the order size for large orders and null otherwise.
    """
    block_count = coalesce(ceil(col("size") / block_size), lit(1))
    block = col("block")
    other_block = col("against")
    blocks = (
        items.select("order_id", "product_id", block_count.alias("blocks"))
        .withColumn("block", pmod(xxhash64("product_id"), col("blocks")))
        # Otherwise Spark would reuse the join's partitioning and process a whole order in one task.
        .repartition("order_id", "block")
        .groupBy("order_id", "blocks", "block")
        .agg(collect_list("product_id").alias("products"))
    )
    # One row per pair of distinct blocks in an order. A side is missing if its block is empty.
    block_pairs = (
        blocks.filter(col("blocks") > 1)
        .withColumn("against", explode(sequence(lit(0), col("blocks") - 1)))
        .filter(block != other_block)
        .groupBy("order_id", least(block, other_block), greatest(block, other_block))
        .agg(collect_list("products").alias("sides"))
    )
    within_block = _cross_product_lists(
        blocks, col("products"), col("products")
    ).filter("one < other")
    across_blocks = _cross_product_lists(block_pairs, get("sides", 0), get("sides", 1))
    pairs = within_block.union(across_blocks).select(
        least("one", "other"), greatest("one", "other")
    )
    return pairs.toDF(*_PAIR_KEY).groupBy(*_PAIR_KEY).agg(count("*").alias("paired"))


def _cross_product_lists(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """Return the Cartesian product of two bounded-size array columns as ``one, other``."""
    exploded = df.select(explode(left).alias("one"), right.alias("others"))
    return exploded.select("one", explode("others").alias("other"))


def _add_pruned_order_counts(
    candidates: DataFrame, large_order_items: DataFrame, min_shared: int
) -> DataFrame:
    """Compute ``shared_orders`` as ``paired`` plus the shared orders that were pruned.

    Pairs that cannot reach ``min_shared`` are dropped first. Each product prunes all its orders
    from some size cutoff upward, so any uncounted shared order is in the pruned list of the product
    with the lower cutoff, and is looked up for the other product.
    """
    upper_bound = col("paired") + least(size("aside_a"), size("aside_b"))
    a_has_lower_cutoff = get("aside_a", 0) <= get("aside_b", 0)
    pruned_orders = when(a_has_lower_cutoff, col("aside_a")).when(
        ~a_has_lower_cutoff, col("aside_b")
    )
    other_product = when(a_has_lower_cutoff, col("product_b")).otherwise(
        col("product_a")
    )
    group_columns = [*_PAIR_KEY, "orders_a", "orders_b", "paired"]
    return (
        candidates.filter(upper_bound >= min_shared)
        .select(
            *group_columns,
            other_product.alias("product_id"),
            explode_outer(pruned_orders["order_id"]).alias("order_id"),
        )
        .join(large_order_items, ["order_id", "product_id"], "left")
        .groupBy(*group_columns)
        .agg((col("paired") + count("size")).alias("shared_orders"))
    )
