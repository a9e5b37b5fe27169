"""Generate valid synthetic data of any size on the executors from key ranges.

New keys continue from the shop's highest key, foreign keys reference existing rows, and unique
values never collide with stored ones. The same seed gives the same rows regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, zeroifnull

from shopmill.functions import words
from shopmill.functions.draws import RowRandom
from shopmill.functions.skus import EAN13, LETTERED, SkuFormat
from shopmill.functions.times import at
from shopmill.operators.conform import project_to_schema, fill_missing_columns
from shopmill.operators.joins import distinct_keys, union_all
from shopmill.operators.ordering import get_next_key
from shopmill.operators.random_parents import (
    PositionIndex,
    assign_random_parent,
    sample_per_row,
)
from shopmill.schema import (
    AMOUNT_TYPE,
    CATEGORIES,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRICE_TYPE,
    PRODUCTS,
    USERS,
    Shop,
    Table,
)
from shopmill.sources.scratch import materialize

# The minimum row count that justifies a task's overhead, and the maximum one task should generate.
_ROWS_PER_TASK = (50_000, 2_000_000)

_CENT = Decimal("0.01")


@dataclass(frozen=True)
class ProductProfile:
    """Inclusive price and stock ranges, price increment and SKU format for generated products."""

    price: tuple[int, int]
    price_step: Decimal
    stock: tuple[int, int]
    sku: SkuFormat


# Product settings for each load profile.
PRODUCT_PROFILES = {
    "small": ProductProfile(
        price=(10, 1000), price_step=_CENT, stock=(0, 100), sku=EAN13
    ),
    "medium": ProductProfile(
        price=(5, 500), price_step=_CENT, stock=(10, 500), sku=LETTERED
    ),
    "large": ProductProfile(
        price=(10, 100), price_step=Decimal(1), stock=(100, 100), sku=EAN13
    ),
}


@dataclass(frozen=True)
class ShopDataGenerator:
    """Generates rows consistent with the state of ``shop`` at the time of each call.

    The shop must contain the parent tables of the generated rows; any other table may be missing.
    """

    spark: SparkSession
    shop: Shop
    as_of: datetime
    seed: int = 0

    def users(self, count: int) -> DataFrame:
        """Generate active users registered at ``as_of``."""
        rng = self._draws(USERS)
        df = self._new_rows_with_unused(USERS, count, partial(words.email_address, rng))
        values = {
            "name": words.person_name(rng),
            "password_hash": rng.hex_digits("password", 64),
            "country": words.country(rng),
        }
        return project_to_schema(df.withColumns(values), USERS, self.as_of)

    def categories(self, count: int) -> DataFrame:
        """Generate categories whose names consist of a word and a number."""
        rng = self._draws(CATEGORIES)
        df = self._new_rows_with_unused(
            CATEGORIES, count, partial(words.category_name, rng)
        )
        with_description = df.withColumn("description", words.category_description(rng))
        return project_to_schema(with_description, CATEGORIES, self.as_of)

    def products(self, count: int, profile: ProductProfile) -> DataFrame:
        """Generate products in random categories."""
        rng = self._draws(PRODUCTS)
        df = self._new_rows_with_unused(
            PRODUCTS,
            count,
            lambda serial: profile.sku.code(serial, self.seed),
            profile.sku.capacity,
        )
        df = assign_random_parent(df, self._keys(CATEGORIES), rng)
        values = {
            "name": words.product_name(rng),
            "price": rng.amount("price", *profile.price, profile.price_step).cast(
                PRICE_TYPE
            ),
            "stock": rng.between("stock", *profile.stock).cast("int"),
        }
        return project_to_schema(df.withColumns(values), PRODUCTS, self.as_of)

    def orders(
        self, count: int, status: str, days: int = 0, total: int = 0
    ) -> DataFrame:
        """Generate orders for random users, placed at ``as_of`` or randomly in the prior ``days``."""
        rng = self._draws(ORDERS)
        df = assign_random_parent(self._new_rows(ORDERS, count), self._keys(USERS), rng)
        values = {"status": lit(status), "total": lit(total).cast(AMOUNT_TYPE)}
        if days:
            age_micros = rng.between(
                "age", 1, timedelta(days=days) // timedelta(microseconds=1)
            )
            values["ordered_at"] = at(self.as_of) - age_micros * expr(
                "INTERVAL 1 MICROSECOND"
            )
        return project_to_schema(df.withColumns(values), ORDERS, self.as_of)

    def basket_lines(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Generate 1-3 lines per order, each with 1-3 units of a random product at its price.

        The lines have no primary key yet; ``order_id, line_no`` identifies them.
        """
        line_count = self._draws(ORDERS).between("lines", 1, 3).cast("int")
        line_no = explode(sequence(lit(1), line_count))
        line_keys = orders.select("order_id", line_no.alias("line_no"))
        rng = RowRandom(self.seed, "order_id", "line_no")
        lines = assign_random_parent(line_keys, _select_unit_prices(products), rng)
        return self._with_quantity(lines, rng.between("quantity", 1, 3))

    def two_product_lines(self, orders: DataFrame) -> DataFrame:
        """Generate lines for two distinct random products per order, 1-4 units each (mostly 2-3).

        The lines have no primary key yet; ``order_id, line_no`` identifies them.
        """
        prices = _select_unit_prices(self.shop["products"])
        lines = sample_per_row(
            orders.select("order_id"), prices, 2, self._draws(ORDERS)
        )
        quantity = RowRandom(self.seed, "order_id", "line_no").one_of(
            "quantity", (1, 2, 2, 3, 3, 4)
        )
        return self._with_quantity(
            lines.withColumnRenamed("draw_no", "line_no"), quantity
        )

    def scattered_lines(self, count: int, unit_price: int) -> DataFrame:
        """Generate single-unit lines at a fixed price, each with a random order and product."""
        rng = self._draws(ORDER_LINES)
        lines = self._new_rows(ORDER_LINES, count)
        for parent in (ORDERS, PRODUCTS):
            lines = assign_random_parent(lines, self._keys(parent), rng)
        values = {"quantity": lit(1), "unit_price": lit(unit_price).cast(PRICE_TYPE)}
        return project_to_schema(lines.withColumns(values), ORDER_LINES, self.as_of)

    def payments(self, orders: DataFrame, method: str) -> DataFrame:
        """Generate one payment for the full total of each given order."""
        amounts_due = PositionIndex(
            orders.select("order_id", col("total").alias("amount"))
        ).rows
        key = col("position") + get_next_key(self.shop, PAYMENTS)
        values = {PAYMENTS.key: key, "method": lit(method)}
        return project_to_schema(amounts_due.withColumns(values), PAYMENTS, self.as_of)

    def _draws(self, table: Table) -> RowRandom:
        return RowRandom(self.seed, lit(table.name), table.key)

    def _keys(self, table: Table) -> DataFrame:
        return self.shop[table.name].select(table.key)

    def _with_quantity(self, lines: DataFrame, quantity: Column) -> DataFrame:
        quantity = quantity.cast("int").alias("quantity")
        lines = lines.select(
            "order_id", "line_no", "product_id", quantity, "unit_price"
        )
        return fill_missing_columns(lines, ORDER_LINES, self.as_of)

    def _new_rows(self, table: Table, count: int) -> DataFrame:
        max_partitions, min_partitions = (
            math.ceil(count / limit) for limit in _ROWS_PER_TASK
        )
        num_partitions = max(
            1,
            min_partitions,
            min(max_partitions, self.spark.sparkContext.defaultParallelism),
        )
        start = get_next_key(self.shop, table)
        return self.spark.range(
            start, start + count, numPartitions=num_partitions
        ).toDF(table.key)

    def _new_rows_with_unused(
        self,
        table: Table,
        count: int,
        value_fn: Callable[[Column], Column],
        capacity: float = math.inf,
    ) -> DataFrame:
        """Generate new keys, each with a value for the table's unique column that no stored row has.

        ``value_fn`` must return distinct values for any ``capacity`` consecutive serial numbers.
        Each row starts with its key as the serial number and adds ``count`` on every collision with
        a stored value, so new rows never collide with each other.
        """
        key = col(table.key)
        column = table.unique_fields[1].name
        df = pending = self._new_rows(table, count)
        failed_attempts = []
        while table.name in self.shop and len(failed_attempts) * count < capacity:
            existing_values = distinct_keys(self.shop[table.name], column)
            candidates = pending.withColumn(
                column, value_fn(key + len(failed_attempts) * count)
            )
            collisions = candidates.join(existing_values, column, "left_semi").select(
                key
            )
            if collisions.isEmpty():
                break
            pending = materialize(collisions)
            failed_attempts.append(pending)
        if (len(failed_attempts) + 1) * count > capacity:
            raise ValueError(f"{table.name}.{column} has run out of unused values")
        if not failed_attempts:
            return df.withColumn(column, value_fn(key))
        failure_counts = (
            union_all(failed_attempts).groupBy(key).agg(F.count("*").alias("failures"))
        )
        serial = key + zeroifnull("failures") * count
        return df.join(failure_counts, table.key, "left").select(
            key, value_fn(serial).alias(column)
        )


def _select_unit_prices(products: DataFrame) -> DataFrame:
    return products.select("product_id", col("price").alias("unit_price"))
