"""Changes to products and categories."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shopmill.change import Change, ChangeRefused, require_no_violations, update
from shopmill.functions import rules
from shopmill.functions.times import at, years_before
from shopmill.operators.conform import (
    project_to_schema,
    is_valid,
    get_rejected_rows,
    conform_with_foreign_keys,
)
from shopmill.operators.inserts import insert_rows
from shopmill.operators.joins import (
    distinct_keys,
    flag_matches,
    flag_unreferenced,
    union_all,
)
from shopmill.operators.ordering import with_new_keys
from shopmill.schema import ARCHIVED_PRODUCTS, CATEGORIES, PRODUCTS, Shop
from shopmill.session import create_literal_df
from shopmill.sources.scratch import materialize

log = logging.getLogger(__name__)

REJECTED_CATEGORIES = "rejected_categories"
REJECTED_DELIVERIES = "rejected_deliveries"

# Categories that must always exist in the shop.
DEFAULT_CATEGORIES = {
    "Gaming": "Video game accessories and consoles",
    "Office": "Furniture and stationery",
}


def add_categories(
    shop: Shop,
    descriptions: Mapping[str, str],
    as_of: datetime,
    extra_categories: DataFrame | None = None,
) -> Change:
    """Insert the first candidate for each new category name, matching names exactly.

    Candidates come from ``descriptions`` (name to description), then from ``extra_categories``
    ordered by its own ``category_id``. If ``extra_categories`` is given, invalid candidates are
    quarantined in ``rejected_categories``.
    """
    spark = shop["categories"].sparkSession
    literal_rows = [
        (position, *entry) for position, entry in enumerate(descriptions.items())
    ]
    sources = [
        create_literal_df(
            spark, literal_rows, "category_id bigint, name string, description string"
        )
    ]
    sources += [] if extra_categories is None else [extra_categories]
    candidates = union_all(
        df.select(
            struct(lit(source_index), "category_id").alias("offer"),
            "name",
            "description",
        )
        for source_index, df in enumerate(sources)
    )
    quarantine_table = None if extra_categories is None else REJECTED_CATEGORIES
    return insert_rows(shop, CATEGORIES, candidates, "offer", as_of, quarantine_table)


def insert_missing_products(shop: Shop, feed: DataFrame, as_of: datetime) -> Change:
    """Insert a product from the first valid delivery of each new SKU; skip existing SKUs."""
    return insert_rows(
        shop, PRODUCTS, feed.distinct(), "feed_id", as_of, REJECTED_DELIVERIES
    )


def upsert_stock(shop: Shop, feed: DataFrame, as_of: datetime) -> Change:
    """Upsert deliveries: insert a product for each new SKU and add stock to existing ones.

    The first valid delivery of a new SKU sets its name, price and category. ``created_at`` is set
    to ``as_of`` for every delivered product. Summed deliveries can overflow 32 bits, so ``stock``
    is widened to 64 bits. The report has ``sku, is_new, deliveries``, where ``deliveries`` counts
    the accepted feed rows.
    """
    products = shop["products"]
    conformed_feed = materialize(
        conform_with_foreign_keys(feed.distinct(), PRODUCTS, shop)
    )
    valid_deliveries = conformed_feed.filter(is_valid())
    # If a SKU is duplicated in the catalogue, update only the oldest row to avoid double counting.
    existing_skus = (
        products.join(distinct_keys(valid_deliveries, "sku"), "sku", "left_semi")
        .groupBy("sku")
        .agg(F.min("product_id").alias("product_id"))
    )
    sku_totals = materialize(
        valid_deliveries.groupBy("sku")
        .agg(
            F.min(struct("feed_id", "category_id", "name", "price")).alias("first"),
            F.sum("stock").alias("units"),
            count("*").alias("deliveries"),
        )
        .join(existing_skus, "sku", "left")
    )
    is_new = isnull("product_id")
    units = col("units")
    now = at(as_of)
    new_skus = sku_totals.filter(is_new).select("sku", "first.*", units.alias("stock"))
    new_products = project_to_schema(
        with_new_keys(new_skus, ["feed_id"], shop, PRODUCTS), PRODUCTS, as_of
    )
    products_with_units = products.join(
        sku_totals.select("product_id", units), "product_id", "left"
    )
    column_updates = {
        "stock": col("stock") + zeroifnull(units),
        "created_at": when(units.isNull(), col("created_at")).otherwise(now),
    }
    timestamp_changed = units.isNotNull() & ~col("created_at").eqNullSafe(now)
    return Change(
        replace={
            "products": products_with_units.withColumns(column_updates)
            .select(PRODUCTS.columns)
            .union(new_products)
        },
        append={REJECTED_DELIVERIES: get_rejected_rows(conformed_feed)},
        report=sku_totals.select("sku", is_new.alias("is_new"), "deliveries"),
        updated=products_with_units.filter((units > 0) | timestamp_changed),
    )


def reprice_by_category(
    shop: Shop, keyword: str = "luxury", factor: Decimal = Decimal("1.10")
) -> Change:
    """Multiply prices, rounding to cents, in categories whose description contains a keyword.

    Raises ``ChangeRefused`` if any new price would overflow its column or drop to zero.
    """
    matching_categories = shop["categories"].filter(
        col("description").rlike(f"(?i){re.escape(keyword)}")
    )
    products = flag_matches(
        shop["products"], matching_categories, "category_id", "chosen"
    )
    field = PRODUCTS.field("price")
    price = col("price")
    new_price = rules.coerce_to_field(price * lit(Decimal(str(factor))), field)
    newly_out_of_range = rules.violates_range(new_price, field) & ~rules.violates_range(
        price, field
    )
    require_no_violations(
        products.filter(
            col("chosen") & (new_price.isNull() | newly_out_of_range)
        ).select("sku", price),
        "a new price does not fit its column",
    )
    return update(PRODUCTS, products, "price", new_price, col("chosen"))


def restock(shop: Shop, below: int = 5, add: int = 50) -> Change:
    """Add units to every product whose stock is strictly below a threshold."""
    stock = col("stock")
    return update(PRODUCTS, shop["products"], "stock", stock + add, stock < below)


def delete_empty_categories(shop: Shop, strict: bool = True) -> Change:
    """Delete the categories that no product references.

    A product with a null ``category_id`` could belong to any category, so in strict mode it blocks
    all deletions. The report covers both modes: ``category_id, name, deleted, deleted_lenient``.
    """
    categories, is_conclusive = flag_unreferenced(
        shop["categories"], shop["products"], "category_id"
    )
    categories = categories.withColumnsRenamed(
        {"unreferenced_strict": "deleted", "unreferenced": "deleted_lenient"}
    )
    report = categories.select("category_id", "name", "deleted", "deleted_lenient")
    if strict and not is_conclusive:
        return Change(report=report)
    remaining_categories = categories.filter(
        ~col("deleted" if strict else "deleted_lenient")
    )
    return Change(
        replace={"categories": remaining_categories.select(CATEGORIES.columns)},
        report=report,
    )


def archive_products(
    shop: Shop, as_of: datetime, years: int = 2, strict: bool = True
) -> Change:
    """Move out-of-stock products that are more than ``years`` old to ``archived_products``.

    An eligible product that an order line references is blocked. If any are blocked, strict mode
    archives nothing and lenient mode archives the rest. The report has
    ``product_id, due, blocked, location, location_lenient``.
    """
    is_before_cutoff = col("created_at") < years_before(as_of, years)
    products = shop["products"].withColumn(
        "due", ((col("stock") == 0) & is_before_cutoff).eqNullSafe(True)
    )
    referenced_ids = distinct_keys(shop["order_lines"], "product_id")
    blocked_ids = materialize(
        products.filter("due").select("product_id").join(referenced_ids, "product_id")
    )
    blocked_count = blocked_ids.count()
    if blocked_count:
        log.warning(
            "%d products are due for the archive but still on order lines",
            blocked_count,
        )
    products = flag_matches(products, blocked_ids, "product_id", "blocked")
    archive_conditions = {
        "location": col("due") & (blocked_count == 0),
        "location_lenient": col("due") & ~col("blocked"),
    }
    location_columns = [
        when(should_archive, ARCHIVED_PRODUCTS.name)
        .otherwise(PRODUCTS.name)
        .alias(name)
        for name, should_archive in archive_conditions.items()
    ]
    report = products.select("product_id", "due", "blocked", *location_columns)
    if strict and blocked_count:
        return Change(report=report)
    should_archive = archive_conditions["location_lenient"]
    return Change(
        replace={"products": products.filter(~should_archive).select(PRODUCTS.columns)},
        append={
            ARCHIVED_PRODUCTS.name: products.filter(should_archive).select(
                PRODUCTS.columns
            )
        },
        report=report,
    )


def preview_catalogue_update(shop: Shop, feed: DataFrame, as_of: datetime) -> DataFrame:
    """Dry-run the stock upsert, repricing and restock, and return the ``compare_products`` diff."""
    updated_shop = upsert_stock(shop, feed, as_of).applied_to(shop)
    try:
        updated_shop = reprice_by_category(updated_shop).applied_to(updated_shop)
    except ChangeRefused as exc:
        log.warning("prices stay as they are: %s", exc)
    updated_shop = restock(updated_shop).applied_to(updated_shop)
    return compare_products(shop["products"], updated_shop["products"])


def compare_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a change record for each product in ``after`` that is new or differs in any column."""
    old, new = (
        df.select("product_id", struct(*PRODUCTS.columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    changed_columns = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in sorted(PRODUCTS.columns)
    ]
    is_existing = col("old").isNotNull()
    return (
        new.join(old, "product_id", "left")
        .select(
            "product_id",
            "new.sku",
            when(is_existing, "updated").otherwise("inserted").alias("change_kind"),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
            col("old.stock").cast("bigint").alias("old_stock"),
            col("new.stock").cast("bigint").alias("new_stock"),
            when(is_existing, concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )
