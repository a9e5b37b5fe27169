from datetime import datetime
from decimal import Decimal

import pytest

from shopmill.change import Change, ChangeRefused
from shopmill.operators import accounts, billing, catalogue, inserts, stock
from shopmill.operators.validation import validate
from shopmill.plans import AS_OF, changes, insights, layout, reports
from shopmill.schema import ORDER_LINES, ORDERS, PAYMENTS, STORED_TABLES, USERS
from shopmill.session import create_literal_df
from shopmill.sources.store import Store, read_shop
from tests.support import columns, make_shop, collect_tuples, values, write_shop

OLD_TIMESTAMP = datetime(2020, 1, 1)


def test_insert_keeps_the_stored_row_and_the_first_new_one(spark):
    shop = make_shop(
        spark,
        products=[{"product_id": 7, "sku": "A", "name": "stored"}],
        product_feed=columns(sku=["A", "B", "B"], name=["ignored", "first", "second"]),
    )
    after = catalogue.insert_missing_products(
        shop, shop["product_feed"], AS_OF
    ).applied_to(shop)
    assert collect_tuples(after["products"], "product_id", "name") == [
        (7, "stored"),
        (8, "first"),
    ]


def test_insert_fills_defaults_and_lets_null_unique_values_repeat(spark):
    shop = make_shop(spark, shop_orders=[{}])
    given = [(1, None, 5), (2, None, 5), (3, 1, 5), (4, 1, 5), (5, 9, 5)]
    rows = create_literal_df(spark, given, "arrival int, order_id bigint, amount int")
    report = inserts.insert_rows(shop, PAYMENTS, rows, "arrival", AS_OF).report
    assert values(report, "outcome") == ["inserted"] * 3 + ["duplicate", "invalid"]
    assert values(report, "paid_at") == [AS_OF] * 3 + [None] * 2


def test_insert_derives_subtotals_and_needs_required_columns(spark):
    shop = make_shop(spark)
    rows = create_literal_df(
        spark, [(1, 3, "0.335")], "arrival int, quantity int, unit_price string"
    )
    report = inserts.insert_rows(shop, ORDER_LINES, rows, "arrival", AS_OF).report
    assert values(report, "subtotal") == [Decimal("1.02")]
    rows = create_literal_df(spark, [(1, "Ana")], "arrival int, name string")
    rejected = inserts.insert_rows(shop, USERS, rows, "arrival", AS_OF, "bad").append[
        "bad"
    ]
    assert values(rejected, "faults") == ["email:required,password_hash:required"]


def test_a_delivery_adds_stock_and_changes_nothing_else_but_the_date(spark):
    shop = make_shop(
        spark,
        products=[{"sku": "A", "stock": 3, "price": 5, "created_at": OLD_TIMESTAMP}],
        product_feed=columns(
            sku=["A", "A"], stock=[10, -1], price=[9, 9], category_id=[None, 4]
        ),
    )
    after = catalogue.upsert_stock(shop, shop["product_feed"], AS_OF).applied_to(shop)
    assert collect_tuples(after["products"], "stock", "price", "created_at") == [
        (13, 5, AS_OF)
    ]
    assert dict(after["products"].dtypes) == dict(
        shop["products"].dtypes, stock="bigint"
    )
    rejected = collect_tuples(after["rejected_deliveries"], "stock", "faults")
    assert rejected == [(-1, "stock:range,category_id:reference")]


def test_a_new_product_does_not_reuse_an_archived_key(spark):
    shop = make_shop(spark, products=[{"sku": "A"}], product_feed=[{"sku": "B"}])
    shop["archived_products"] = make_shop(spark, products=[{"product_id": 5}])[
        "products"
    ]
    after = catalogue.upsert_stock(shop, shop["product_feed"], AS_OF).applied_to(shop)
    assert values(after["products"], "product_id") == [1, 6]


def test_repricing_rounds_halves_up_and_skips_null_descriptions(spark):
    shop = make_shop(
        spark,
        categories=columns(description=["LUXURY goods", None]),
        products=columns(category_id=[1, 2], price=["10.95", "10.95"]),
    )
    prices = values(catalogue.reprice_by_category(shop).replace["products"], "price")
    assert prices == [Decimal("12.05"), Decimal("10.95")]


def test_one_price_that_does_not_fit_refuses_the_repricing(spark, tmp_path, out_dir):
    data_dir = write_shop(
        tmp_path,
        categories=[{"description": "luxury"}],
        products=columns(category_id=[1, 1], price=[1, "99999999.99"]),
    )
    with pytest.raises(ChangeRefused, match="does not fit"):
        changes.reprice_by_category(spark, data_dir, out_dir)
    assert Store(spark, out_dir).version == 0


def test_a_total_that_does_not_fit_refuses_the_settlement(spark):
    lines = [{"order_id": 1, "subtotal": "9999999999.99"}] * 2
    with pytest.raises(ChangeRefused):
        billing.settle_orders(
            make_shop(spark, shop_orders=[{}], order_lines=lines), AS_OF
        )


def test_restock_is_for_stock_strictly_below_five(spark):
    shop = make_shop(spark, products=columns(stock=[0, 4, 5]))
    assert values(catalogue.restock(shop).replace["products"], "stock") == [50, 54, 5]


@pytest.mark.parametrize(
    ("strict", "flags"), [(True, [True, None]), (False, [True, False])]
)
def test_an_order_without_a_user_stops_only_strict_deactivation(spark, strict, flags):
    users = columns(is_active=[True, None])
    shop = make_shop(spark, users=users, shop_orders=columns(user_id=[1, None]))
    after = accounts.deactivate_non_buyers(shop, strict).applied_to(shop)["users"]
    assert (after is shop["users"]) == strict
    assert values(after, "is_active") == flags


@pytest.mark.parametrize(("strict", "kept"), [(True, [1, 2]), (False, [1])])
def test_a_product_without_a_category_stops_only_strict_deletion(spark, strict, kept):
    shop = make_shop(
        spark, categories=[{}, {}], products=columns(category_id=[1, None])
    )
    after = catalogue.delete_empty_categories(shop, strict).applied_to(shop)[
        "categories"
    ]
    assert (after is shop["categories"]) == strict
    assert values(after, "category_id") == kept


@pytest.mark.parametrize(
    ("strict", "sold", "archived"), [(True, 1, []), (False, 1, [2]), (True, 3, [1, 2])]
)
def test_each_product_ends_in_exactly_one_table(
    spark, tmp_path, out_dir, strict, sold, archived
):
    products = columns(stock=[0, 0, 0], created_at=[OLD_TIMESTAMP, OLD_TIMESTAMP, None])
    data_dir = write_shop(
        tmp_path, products=products, order_lines=[{"product_id": sold}]
    )
    changes.archive_products(spark, data_dir, out_dir, strict=strict)
    after = read_shop(spark, out_dir)
    assert values(after["archived_products"], "product_id") == archived
    both = after["products"].unionByName(after["archived_products"])
    assert collect_tuples(both) == collect_tuples(
        read_shop(spark, data_dir)["products"]
    )


def test_a_limit_pays_only_the_first_pending_orders(spark):
    shop = make_shop(
        spark, shop_orders=columns(status=["PENDING"] * 3, total=[0, 5, 6])
    )
    added = billing.pay_pending_orders(shop, AS_OF, limit=1).append["payments"]
    assert collect_tuples(added, "order_id", "amount") == [(2, 5)]


def test_purchases_take_stock_in_time_order_and_strangers_use_none(spark):
    requests = columns(
        user_id=[9, 1, 1, 1],
        product_id=[1, 1, 1, 1],
        total=[1, 2, 3, 4],
        requested_at=[OLD_TIMESTAMP, None, AS_OF, OLD_TIMESTAMP],
    )
    shop = make_shop(
        spark, users=[{}], products=columns(stock=[2, 7]), purchase_requests=requests
    )
    after = stock.apply_purchases(shop, shop["purchase_requests"], AS_OF).applied_to(
        shop
    )
    outcomes = values(after["purchase_outcomes"], "outcome")
    assert outcomes == ["unknown_user", "out_of_stock", "accepted", "accepted"]
    assert collect_tuples(after["shop_orders"]) == [
        (1, 1, AS_OF, "PAID", 4),
        (2, 1, AS_OF, "PAID", 3),
    ]
    assert values(after["products"], "stock") == [0, 7]


def test_a_bad_edit_undoes_its_transaction_even_if_mended(spark):
    edits = columns(
        txn_id=[1, 2, 2, 2], product_id=[1, 1, 2, 2], new_stock=[3, 8, -10, 4]
    )
    shop = make_shop(spark, products=columns(stock=[1, 1]), stock_edits=edits)
    after = stock.apply_stock_transactions(shop, shop["stock_edits"]).applied_to(shop)
    assert values(after["products"], "stock") == [3, 1]
    assert collect_tuples(after["stock_edit_violations"], "edit_id", "rule") == [
        (3, "range")
    ]


@pytest.mark.parametrize(
    ("level", "stored", "rules"), [(-10, 1, ["range"]), (4, 4, [])]
)
def test_the_gate_holds_back_only_new_violations(spark, tmp_path, level, stored, rules):
    folder = write_shop(
        tmp_path,
        products=[{"stock": 1, "price": -1}],
        stock_edits=[{"product_id": 1, "new_stock": level}],
    )
    assert (
        values(changes.apply_stock_count_if_valid(spark, folder, folder), "rule")
        == rules
    )
    assert values(read_shop(spark, folder)["products"], "stock") == [stored]


def test_the_gate_sees_children_that_lose_their_parent(spark, tmp_path):
    store = Store(
        spark, write_shop(tmp_path, users=[{}, {}], shop_orders=[{"user_id": 2}])
    )
    change = Change(replace={"users": store.current["users"].filter("user_id = 1")})
    violations = changes.commit_if_valid(store, "remove a buyer", change)
    assert (collect_tuples(violations), store.version) == (
        [("shop_orders", 1, "user_id", "reference")],
        0,
    )


def test_a_rejected_batch_blocks_no_later_one(spark):
    emails = [f"{it}@shop.example" for it in "aabb"]
    shop = make_shop(spark, signups=columns(batch_id=[1, 2, 2, 3], email=emails))
    after = accounts.load_signup_batches(shop, shop["signups"], AS_OF).applied_to(shop)
    assert collect_tuples(after["users"], "user_id", "email") == [
        (1, emails[0]),
        (2, emails[3]),
    ]
    rejected = collect_tuples(after["rejected_signup_batches"], "signup_id", "outcome")
    assert rejected == [(2, "clash"), (3, "clash")]


def test_batches_for_a_table_without_unique_columns_need_only_their_parents(spark):
    shop = make_shop(spark, users=[{}])
    given = [(1, 1, 1), (2, 2, 1), (3, 2, 9), (4, 3, None)]
    rows = create_literal_df(spark, given, "arrival int, upload bigint, user_id bigint")
    report = inserts.insert_batches(
        shop, ORDERS, rows, "upload", "arrival", AS_OF, "bad"
    ).report
    assert collect_tuples(report) == [
        (1, 1, "loaded", 1),
        (2, 2, "orphan", None),
        (3, 1, "loaded", 2),
    ]


def test_changes_build_on_each_other_keep_the_rules_and_can_be_rerun(
    spark, small_dir, out_dir
):
    def state():
        shop = read_shop(spark, out_dir)
        return [collect_tuples(shop[table.name]) for table in STORED_TABLES]

    for job in (
        changes.import_signups,
        changes.insert_missing_products,
        changes.apply_purchases,
        changes.pay_pending_orders,
        changes.soft_delete_orders,
        changes.delete_orders_cascade,
        changes.merge_duplicate_users,
        changes.add_categories,
        changes.apply_removal_requests,
        changes.settle_orders,
    ):
        job(spark, small_dir, out_dir)
        once = state()
        job(spark, small_dir, out_dir)
        assert state() == once, job.__name__
    assert validate(read_shop(spark, out_dir)).isEmpty()


def test_refreshing_the_summary_again_removes_nothing(spark, small_dir, out_dir):
    first, second = (
        insights.refresh_category_revenue(spark, small_dir, out_dir) for _ in range(2)
    )
    assert any(values(first, "revenue_removed"))
    assert not any(values(second, "revenue_removed"))
    assert values(second, "revenue_after") == values(first, "revenue_after")


def test_a_summary_that_another_job_outdated_is_made_afresh(spark, small_dir, out_dir):
    insights.refresh_category_revenue(spark, small_dir, out_dir)
    changes.truncate_tables(spark, small_dir, out_dir)
    assert insights.refresh_category_revenue(spark, small_dir, out_dir).isEmpty()


@pytest.mark.parametrize(("units", "reported"), [(1, 4), (2**31 - 1, None)])
def test_stock_keeps_its_types_whatever_is_delivered(spark, tmp_path, units, reported):
    folder = write_shop(
        tmp_path, products=columns(stock=[3, 0]), product_feed=[{"stock": units}]
    )
    changes.upsert_stock(spark, folder, folder)
    restocked = changes.restock(spark, folder, folder, below=1, add=7)
    for result in (
        restocked,
        reports.stock_lookup(spark, folder, product_ids=[1, 2, 9]),
    ):
        assert (dict(result.dtypes)["stock"], values(result, "stock")) == (
            "int",
            [reported, 7],
        )
    layout.init_shop_store(spark, folder, f"{tmp_path}/moved")
    stored = read_shop(spark, f"{tmp_path}/moved")["products"]
    assert (dict(stored.dtypes)["stock"], values(stored, "stock")) == (
        "bigint",
        [3 + units, 7],
    )


def test_each_audit_run_logs_only_its_own_day(spark, tmp_path):
    folder = write_shop(tmp_path, users=[{"is_active": False}])
    days = [datetime(2024, 3, 10), datetime(2024, 3, 11)]
    logs = [changes.log_inactive_users(spark, folder, folder, day) for day in days]
    assert collect_tuples(logs[-1]) == [(1, days[0], 1), (1, days[1], 2)]


def test_products_that_share_a_sku_are_audited_each_on_its_own(spark, tmp_path):
    products = columns(sku=["A", "A"], stock=[9, 0])
    folder = write_shop(
        tmp_path, products=products, product_feed=[{"sku": "A", "stock": 1}]
    )
    audit = changes.product_change_audit(spark, folder)
    assert collect_tuples(audit, "product_id", "sku", "new_stock") == [
        (1, "A", 10),
        (2, "A", 50),
    ]


def test_a_moved_shop_serves_no_request_twice(spark, tmp_path):
    request = {"user_id": 1, "product_id": 1}
    folder = write_shop(
        tmp_path / "in", users=[{}], products=[{}], purchase_requests=[request]
    )
    changes.apply_purchases(spark, folder, f"{tmp_path}/old")
    layout.init_shop_store(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert changes.apply_purchases(spark, folder, f"{tmp_path}/new").isEmpty()
    assert read_shop(spark, f"{tmp_path}/new")["shop_orders"].count() == 1


def test_one_listed_deletion_frees_the_next(spark, tmp_path):
    folder = write_shop(
        tmp_path,
        users=[{}, {}],
        categories=[{}],
        products=[{"category_id": 1}],
        shop_orders=columns(user_id=[1, 2]),
        order_lines=columns(order_id=[1, 1], product_id=[1, 1]),
        payments=[{"order_id": 2}],
    )
    report = changes.apply_removal_requests(
        spark, folder, folder, [2, 9], [1, 2], [1, 2], [1], [1]
    )
    assert collect_tuples(report) == [
        ("cancel_order", 2, "cancelled", 0, 0),
        ("cancel_order", 9, "unknown", 0, 0),
        ("delete_category", 1, "deleted", 0, 1),
        ("delete_order", 1, "deleted", 0, 3),
        ("delete_order", 2, "blocked", 1, 0),
        ("delete_product", 1, "deleted", 0, 1),
        ("delete_user", 1, "deleted", 0, 1),
        ("delete_user", 2, "blocked", 1, 0),
    ]
    store = Store(spark, folder)
    assert (store.version, store.current["refused_removals"].count()) == (1, 3)
    assert collect_tuples(store.current["shop_orders"], "order_id", "status") == [
        (2, "CANCELLED")
    ]
