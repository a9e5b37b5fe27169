"""Recommend products using cluster-based collaborative filtering.

Users and products are clustered by label propagation over the purchase graph (Barber and Clark,
"Detecting network communities by propagating labels under constraints", 2009). Each user is then
recommended the most popular products in their cluster, with global popularity as a fallback. Every
step is linear in the number of purchases: there is no user-product cross join and no item-item
comparison.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
)

from shopmill.functions.times import at
from shopmill.operators.joins import join_aggregate
from shopmill.operators.ordering import with_running_totals
from shopmill.schema import Shop
from shopmill.sources.scratch import materialize

_PROPAGATION_PASSES = 2

# Pseudo-count of average users per cluster, which shrinks small clusters towards global popularity.
_PRIOR_USERS = 20

# A user's candidates are generated in chunks of this size so they can be spread across tasks.
_PIECE = 1_000


def recommend_products(
    shop: Shop, train_before: datetime, count: int = 10
) -> DataFrame:
    """Return ``user_id, list_rank, product_id`` for the top products each buyer has not yet bought."""
    purchases = materialize(
        shop["order_lines"]
        .dropna(subset="product_id")
        .join(
            shop["shop_orders"].filter(col("ordered_at") < at(train_before)), "order_id"
        )
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count("*").alias("lines"))
    )
    users, products = (
        materialize(purchases.groupBy(key).agg(F.count("*").alias(count_col)))
        for key, count_col in (("user_id", "bought"), ("product_id", "buyers"))
    )
    products = products.withColumn("reach", col("buyers") / users.count())
    user_clusters = _cluster_users(purchases, products)
    rankings = materialize(_rank_products(purchases, products, user_clusters))
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    # Spark underestimates the size of exploded rows; the hint keeps it from broadcasting them.
    candidate_ranks = _generate_candidate_ranks(
        users.join(user_clusters, "user_id"), count
    ).hint("merge")
    return (
        join_aggregate(candidate_ranks, rankings, ["taste", "place"])
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id", row_number().over(rank_window).alias("list_rank"), "product_id"
        )
        .filter(col("list_rank") <= count)
    )


def _cluster_users(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``user_id, taste``, where ``taste`` is the user's cluster label.

    Each user's label is initialized to their product with the highest TF-IDF score.
    """
    tfidf_key = struct(-col("lines") * log("reach"), "product_id")
    user_clusters = materialize(
        purchases.join(products, "product_id")
        .groupBy("user_id")
        .agg(
            F.max(tfidf_key)["product_id"].alias("taste"),
            F.sum("lines").alias("weight"),
        )
    )
    total_lines = user_clusters.agg(F.sum("weight")).first()[0]
    for _ in range(_PROPAGATION_PASSES):
        product_clusters = _propagate_labels(
            purchases, user_clusters, "user_id", "product_id", total_lines
        )
        user_clusters = _propagate_labels(
            purchases, product_clusters, "product_id", "user_id", total_lines
        )
    return user_clusters.drop("weight")


def _propagate_labels(
    purchases: DataFrame,
    source_clusters: DataFrame,
    source_key: str,
    target_key: str,
    total_lines: int,
) -> DataFrame:
    """Assign each target node to the cluster with the most observed minus expected order lines."""
    shares = source_clusters.groupBy("taste").agg(
        (F.sum("weight") / total_lines).alias("share")
    )
    weights = purchases.groupBy(target_key).agg(F.sum("lines").alias("weight"))
    votes = (
        purchases.join(source_clusters, source_key)
        .groupBy(target_key, "taste")
        .agg(F.sum("lines").alias("lines"))
    )
    modularity_gain = struct(col("lines") - col("weight") * col("share"), "taste")
    return materialize(
        join_aggregate(join_aggregate(votes, shares, ["taste"]), weights, [target_key])
        .groupBy(target_key, "weight")
        .agg(F.max(modularity_gain)["taste"].alias("taste"))
    )


def _rank_products(
    purchases: DataFrame, products: DataFrame, user_clusters: DataFrame
) -> DataFrame:
    """Return ``taste, product_id, score, place`` per cluster; the global ranking has a null ``taste``."""
    global_scores = products.select(
        "product_id", (col("reach") * _PRIOR_USERS).alias("score")
    )
    cluster_scores = (
        purchases.join(user_clusters, "user_id")
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("fans"))
        .join(global_scores, "product_id")
        .select("taste", "product_id", (col("fans") + col("score")).alias("score"))
    )
    scores = cluster_scores.unionByName(global_scores, allowMissingColumns=True)
    return with_running_totals(
        scores, [desc("score"), "product_id"], {"place": lit(1)}, ["taste"]
    )


def _generate_candidate_ranks(users: DataFrame, count: int) -> DataFrame:
    """Return ``user_id, taste, place`` for the top ranks of each user's cluster and global rankings.

    Extra ranks are included to allow for filtering out products the user has already bought.
    """
    max_rank = col("bought") + count
    chunk_start = col("first_place")
    return (
        users.withColumn("taste", explode(array("taste", lit(None))))
        .withColumn("first_place", explode(sequence(lit(1), max_rank, lit(_PIECE))))
        .repartition("user_id", "taste", "first_place")
        .withColumn(
            "place",
            explode(sequence(chunk_start, least(chunk_start + _PIECE - 1, max_rank))),
        )
        .select("user_id", "taste", "place")
    )
