import math
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shopmill.functions.draws import RowRandom
from shopmill.functions.skus import SkuFormat
from shopmill.operators import generate
from shopmill.operators.generate import PRODUCT_PROFILES, ShopDataGenerator
from shopmill.operators.validation import validate_additions
from shopmill.plans import AS_OF, synthetic
from shopmill.sources.store import read_shop
from tests.support import columns, make_shop, settings, collect_tuples, values


def assert_matches_distribution(samples, weights):
    """Assert that each value's count is within six standard deviations of its expected count."""
    counts = Counter(samples)
    weights = Counter(weights)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / weights.total()
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, value


def is_ean13(code: str) -> bool:
    checksum = sum(
        int(digit) * (3 if index % 2 else 1) for index, digit in enumerate(code)
    )
    return len(code) == 13 and checksum % 10 == 0


def test_users_and_categories_are_valid_and_continue_key_sequence(spark, sample_dir):
    shop = read_shop(spark, sample_dir)
    users = synthetic.generate_users(spark, sample_dir)
    max_user_id = max(values(shop["users"], "user_id"))
    assert values(users, "user_id") == list(range(max_user_id + 1, max_user_id + 1001))
    assert all(
        re.fullmatch("[0-9a-f]{64}", digest)
        for digest in values(users, "password_hash")
    )
    assert set(collect_tuples(users, "registered_at", "is_active")) == {(AS_OF, True)}
    assert min(len(set(values(users, column))) for column in ("name", "country")) > 10
    categories = synthetic.generate_categories(spark, sample_dir)
    assert categories.count() == 100
    assert validate_additions(
        shop, {"users": users, "categories": categories}
    ).isEmpty()


def test_products_match_their_profile(spark, sample_dir):
    products = synthetic.generate_products(spark, sample_dir).collect()
    category_ids = values(read_shop(spark, sample_dir)["categories"], "category_id")
    for profile, price_range, stock_levels, is_sku in (
        ("small", (10, 1000), range(101), is_ean13),
        (
            "medium",
            (5, 500),
            range(10, 501),
            re.compile("[A-Za-z]{2}-[0-9]{8}").fullmatch,
        ),
        ("large", (10, 100), [100], is_ean13),
    ):
        rows = [row for row in products if row.profile == profile]
        assert sorted(row.product_id for row in rows) == list(range(1, 1001))
        assert len({row.sku for row in rows if is_sku(row.sku)}) == 1000
        assert all(price_range[0] <= row.price <= price_range[1] for row in rows)
        assert all(row.price % 1 == 0 for row in rows) == (profile == "large")
        assert_matches_distribution((row.stock for row in rows), stock_levels)
        assert_matches_distribution((row.category_id for row in rows), category_ids)


def test_orders_are_uniform_over_sparse_user_ids_and_days(spark):
    user_ids = [-5, 1, 2, 900, 2**40]
    shop = make_shop(spark, users=columns(user_id=user_ids))
    orders = (
        ShopDataGenerator(spark, shop, AS_OF)
        .orders(30_000, "DELIVERED", days=100)
        .collect()
    )
    assert_matches_distribution((row.user_id for row in orders), user_ids)
    days = [(AS_OF - timedelta(days_ago)).date() for days_ago in range(1, 101)]
    assert_matches_distribution((row.ordered_at.date() for row in orders), days)


def test_order_lines_reference_two_distinct_products_at_catalogue_price(spark):
    shop = make_shop(spark, products=columns(product_id=[3, 4, 9], price=[3, 4, 9]))
    orders = spark.range(6000).toDF("order_id")
    lines = ShopDataGenerator(spark, shop, AS_OF).two_product_lines(orders).collect()
    assert (
        len({(row.order_id, row.product_id) for row in lines}) == len(lines) == 12_000
    )
    assert all(row.subtotal == row.quantity * row.product_id for row in lines)
    assert_matches_distribution(
        (row.quantity for row in lines), {1: 1, 2: 2, 3: 2, 4: 1}
    )
    expected_pairs = [(line_no, product) for line_no in (1, 2) for product in (3, 4, 9)]
    assert_matches_distribution(
        ((row.line_no, row.product_id) for row in lines), expected_pairs
    )


@pytest.mark.parametrize("products", [0, 1])
def test_lines_per_order_are_capped_by_product_count(spark, products):
    shop = make_shop(spark, products=[{}] * products, shop_orders=[{}])
    assert (
        ShopDataGenerator(spark, shop, AS_OF)
        .two_product_lines(shop["shop_orders"])
        .count()
        == products
    )


def test_sampling_without_replacement_is_uniform_over_permutations(spark):
    samples = (
        spark.range(24_000)
        .select(RowRandom(0, "id").different_below("test", 4, 3))
        .collect()
    )
    permutations = [
        (a, b, c)
        for a in range(4)
        for b in range(4)
        for c in range(4)
        if len({a, b, c}) == 3
    ]
    assert_matches_distribution((tuple(row[0]) for row in samples), permutations)


def test_skips_existing_skus_and_raises_when_exhausted(spark):
    profile = replace(
        PRODUCT_PROFILES["small"], sku=SkuFormat(100, lambda col: col.cast("string"))
    )

    def generate_skus(existing_skus: range) -> list[int]:
        shop = make_shop(spark, products=columns(sku=map(str, existing_skus)))
        products = ShopDataGenerator(spark, shop, AS_OF).products(20, profile)
        return values(products.withColumn("sku", F.col("sku").cast("int")), "sku")

    skus = generate_skus(range(50))
    assert len(set(skus)) == 20 and min(skus) >= 50
    with pytest.raises(ValueError, match="run out"):
        generate_skus(range(100))


@pytest.mark.parametrize(
    "job",
    [
        synthetic.generate_users,
        synthetic.generate_products,
        synthetic.generate_orders,
        synthetic.generate_order_lines,
    ],
)
def test_output_depends_on_seed_but_not_on_partitioning(
    spark, small_dir, monkeypatch, job
):
    baseline = collect_tuples(job(spark, small_dir))
    monkeypatch.setattr(generate, "_ROWS_PER_TASK", (30, 300))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert collect_tuples(job(spark, small_dir)) == baseline
    assert collect_tuples(job(spark, small_dir, seed=1)) != baseline
