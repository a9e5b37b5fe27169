from datetime import datetime
from decimal import Decimal

from shopmill.operators import reports
from tests.support import columns, make_shop, collect_tuples, values


def test_products_above_category_avg_excludes_null_categories(spark):
    products = columns(price=[10, 20, 30, 1, 99], category_id=[1, 1, 1, None, None])
    above_avg_df = reports.products_above_category_avg(
        make_shop(spark, products=products)
    )
    assert values(above_avg_df, "price") == [30]


def test_category_revenue_uses_exclusive_threshold_and_includes_cancelled_orders(spark):
    shop = make_shop(
        spark,
        categories=columns(name=["At", "Above"]),
        products=columns(category_id=[1, 2]),
        shop_orders=[{"status": "CANCELLED"}],
        order_lines=columns(
            order_id=[1, 1], product_id=[1, 2], subtotal=["5000", "5000.01"]
        ),
    )
    assert collect_tuples(reports.category_revenue(shop)) == [
        ("Above", Decimal("5000.01"))
    ]


def test_latest_order_ranks_null_dates_first_and_breaks_ties_by_highest_id(spark):
    order_time = datetime(2024, 5, 1)
    orders = columns(
        user_id=[1, 1, None, None],
        ordered_at=[None, order_time, order_time, order_time],
    )
    latest_df = reports.latest_order_per_user(make_shop(spark, shop_orders=orders))
    assert collect_tuples(latest_df, "user_id", "order_id") == [(1, 1), (None, 4)]


def test_users_without_orders_ignores_orders_with_null_user_id(spark):
    shop = make_shop(spark, users=[{}, {}], shop_orders=columns(user_id=[1, None]))
    assert collect_tuples(reports.users_without_orders(shop)) == [(2,)]


def test_vip_customers_excludes_average_of_exactly_500(spark):
    orders = columns(
        user_id=[1, 1, 1, 1, 2],
        status=["PAID", "DELIVERED", "SHIPPED", "PAID", "PAID"],
        total=[400, 600, 9000, None, "500.01"],
    )
    vips_df = reports.vip_customers(
        make_shop(spark, users=[{}, {}], shop_orders=orders)
    )
    assert collect_tuples(vips_df, "user_id", "avg_ticket") == [(2, 500.01)]


def test_standard_price_tier_includes_both_bounds(spark):
    shop = make_shop(spark, products=columns(price=["49.99", "50", "200", "200.01"]))
    tiers = values(reports.price_tiers(shop), "tier")
    assert tiers == ["Budget", "Standard", "Standard", "Premium"]


def test_orders_by_weekday_pads_names_and_sorts_sunday_first_and_nulls_last(spark):
    orders = columns(ordered_at=[None, datetime(2024, 1, 10), datetime(2024, 1, 7)])
    weekday_rows = reports.orders_by_weekday(
        make_shop(spark, shop_orders=orders)
    ).collect()
    assert weekday_rows == [(0, "Sunday   ", 1), (3, "Wednesday", 1), (None, None, 1)]


def test_users_by_email_domain_requires_full_domain_match(spark):
    domains = [
        "MAIL.example",
        "mail.example.test",
        "amail.example",
        "mailxexample",
        "mail.example\n",
    ]
    shop = make_shop(spark, users=columns(email=[f"a@{domain}" for domain in domains]))
    matched_df = reports.users_by_email_domain(shop, ["mail.example"])
    assert values(matched_df, "email") == ["a@MAIL.example"]


def test_tied_prices_share_rank_and_leave_gaps(spark):
    products = columns(price=[9, 8, 7, 7, 6, 5, 5, 5, 4], category_id=[1] * 5 + [2] * 4)
    top_df = reports.top_priced_per_category(
        make_shop(spark, categories=[{}, {}], products=products)
    )
    assert values(top_df, "price_rank") == [1, 2, 3, 3, 1, 1, 1]


def test_sales_detail_limit_keeps_lowest_order_ids(spark):
    shop = make_shop(
        spark,
        users=[{}],
        categories=[{}],
        products=[{"category_id": 1}],
        shop_orders=[{"user_id": 1, "status": "DELIVERED"}] * 2,
        order_lines=columns(order_id=[2, 1, 1], product_id=[1, 1, 1]),
    )
    assert values(reports.sales_detail(shop, limit=2), "line_id") == [2, 3]
