from pathlib import Path

import pytest

from shopmill.change import ChangeRefused
from shopmill.operators.validation import require_valid, validate, validate_additions
from shopmill.sources.store import read_shop
from tests.support import columns, make_shop, collect_tuples, write_shop


def test_primary_keys_must_be_non_null_and_unique_but_null_foreign_keys_may_repeat(
    spark,
):
    shop = make_shop(
        spark,
        shop_orders=columns(
            order_id=[63, -1, -1, None], status=[None, "paid", "PAID", "PAID"]
        ),
        payments=columns(order_id=[None, None, 63, 63, 64, 64]),
    )
    assert collect_tuples(validate(shop)) == [
        ("payments", 3, "order_id", "unique"),
        ("payments", 4, "order_id", "unique"),
        ("payments", 5, "order_id", "reference"),
        ("payments", 6, "order_id", "reference"),
        ("shop_orders", -1, "order_id", "unique"),
        ("shop_orders", -1, "status", "allowed"),
        ("shop_orders", None, "order_id", "required"),
    ]


def test_validate_additions_reports_conflicts_but_ignores_existing_violations(spark):
    shop = make_shop(
        spark, categories=[{}], products=columns(sku=["A", "A"], price=[-1, 1])
    )
    new_products = columns(
        product_id=[2, 3, 4, 5], sku=["B", "A", "C", "D"], category_id=[1, 1, 2, 1]
    )
    additions = {"products": make_shop(spark, products=new_products)["products"]}
    assert collect_tuples(
        validate_additions(shop, additions), "row_key", "column_name", "rule"
    ) == [
        (2, "product_id", "unique"),
        (3, "sku", "unique"),
        (4, "category_id", "reference"),
    ]
    with pytest.raises(ChangeRefused, match="product_id"):
        require_valid(shop, additions)


@pytest.mark.parametrize(
    ("price", "found", "read_again"),
    [(1, [], []), (-1, [("products", 1, "price", "range")], ["products.parquet"])],
)
def test_only_tables_with_violations_are_rescanned(
    spark, tmp_path, price, found, read_again
):
    tables = {
        "users": [{}],
        "products": [{"price": price}],
        "shop_orders": [{"user_id": 1}],
    }
    violations_df = validate(read_shop(spark, write_shop(tmp_path, **tables)))
    assert collect_tuples(violations_df) == found
    assert [Path(file).name for file in violations_df.inputFiles()] == read_again


def test_reports_violations_for_duplicate_rows_with_null_primary_and_foreign_keys(
    spark,
):
    assert collect_tuples(validate(make_shop(spark))) == []
    shop = make_shop(spark, shop_orders=columns(order_id=[None, None], status=["", ""]))
    assert collect_tuples(validate(shop)) == [
        *[("shop_orders", None, "order_id", "required")] * 2,
        *[("shop_orders", None, "status", "allowed")] * 2,
    ]
