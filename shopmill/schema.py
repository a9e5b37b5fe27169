"""Table schemas for the shop: columns, types, defaults and integrity constraints.

These definitions are the single source of truth for readers, checks, loaders and generators.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

Shop = Mapping[str, DataFrame]

# Allowed order statuses and payment methods.
STATUSES = ("PENDING", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")
PAYMENT_METHODS = ("CARD", "PAYPAL", "TRANSFER")
PENDING, PAID, SHIPPED, DELIVERED, CANCELLED = STATUSES
CARD, PAYPAL, TRANSFER = PAYMENT_METHODS

TIMESTAMP_TYPE = "timestamp_ntz"
PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(12,2)"
MONEY_SUM_TYPE = "decimal(38,2)"

# Sentinel for timestamp columns that default to the job's business time (``as_of``).
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    above: int | None = None
    at_least: int | None = None
    allowed: tuple[str, ...] = ()
    is_email: bool = False
    unique: bool = False
    parent: str | None = None
    deleted_with_parent: bool = False
    default: object = None
    product_of: tuple[str, ...] = ()
    arrives_as: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``load_fields`` lists the columns of its load files, in order. A ``redelivered`` table has
    at-least-once delivery, so it may contain exact duplicate rows, including the key.
    """

    name: str
    fields: tuple[Field, ...]
    load_fields: tuple[str, ...] = ()
    redelivered: bool = False

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(f"{self.name} has no column {name!r}")

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def backup_fields(self) -> list[str]:
        """The non-key columns that a backup must include: all except derived columns."""
        return [field.name for field in self.fields[1:] if not field.product_of]

    @property
    def unique_fields(self) -> list[Field]:
        """The primary key, followed by the fields with a unique constraint."""
        return [self.fields[0], *(field for field in self.fields if field.unique)]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        """The schema of the table's files as a DDL string."""
        return ", ".join(
            f"{field.name} {field.arrives_as or field.type}" for field in self.fields
        )


def _key(name: str) -> Field:
    return Field(name, "bigint", required=True)


USERS = Table(
    "users",
    (
        _key("user_id"),
        Field("name", "string", required=True, max_length=100),
        Field(
            "email", "string", required=True, max_length=100, is_email=True, unique=True
        ),
        Field("password_hash", "string", required=True, max_length=255),
        Field("registered_at", TIMESTAMP_TYPE, default=NOW),
        Field("is_active", "boolean", default=True),
        Field("country", "string", max_length=50),
    ),
    load_fields=(
        "name",
        "email",
        "password_hash",
        "registered_at",
        "is_active",
        "country",
    ),
)

CATEGORIES = Table(
    "categories",
    (
        _key("category_id"),
        Field("name", "string", required=True, max_length=50, unique=True),
        Field("description", "string"),
        Field("is_active", "boolean", default=True),
    ),
    load_fields=("name", "description"),
)

PRODUCTS = Table(
    "products",
    (
        _key("product_id"),
        Field("category_id", "bigint", parent="categories"),
        Field("name", "string", required=True, max_length=150),
        Field("price", PRICE_TYPE, required=True, above=0),
        Field("stock", "int", required=True, at_least=0, default=0),
        Field("sku", "string", required=True, max_length=20, unique=True),
        Field("created_at", TIMESTAMP_TYPE, default=NOW),
    ),
    load_fields=("category_id", "name", "price", "stock", "sku"),
)

ORDERS = Table(
    "shop_orders",
    (
        _key("order_id"),
        Field("user_id", "bigint", parent="users"),
        Field("ordered_at", TIMESTAMP_TYPE, default=NOW),
        Field("status", "string", max_length=20, allowed=STATUSES, default=PENDING),
        Field("total", AMOUNT_TYPE, default=0),
    ),
    load_fields=("user_id", "ordered_at", "status", "total"),
)

ORDER_LINES = Table(
    "order_lines",
    (
        _key("line_id"),
        Field("order_id", "bigint", parent="shop_orders", deleted_with_parent=True),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int", required=True, above=0),
        Field("unit_price", PRICE_TYPE, required=True),
        Field("subtotal", AMOUNT_TYPE, product_of=("quantity", "unit_price")),
    ),
    load_fields=("order_id", "product_id", "quantity", "unit_price"),
)

PAYMENTS = Table(
    "payments",
    (
        _key("payment_id"),
        Field("order_id", "bigint", parent="shop_orders", unique=True),
        Field("paid_at", TIMESTAMP_TYPE, default=NOW),
        Field("method", "string", max_length=50, allowed=PAYMENT_METHODS),
        Field("amount", AMOUNT_TYPE, required=True),
        Field("external_ref", "string", max_length=100),
    ),
    load_fields=("order_id", "method", "amount"),
)

INACTIVE_USER_LOG = Table(
    "inactive_user_log",
    (
        _key("log_id"),
        Field("user_id", "bigint"),
        Field("reported_at", TIMESTAMP_TYPE, default=NOW),
    ),
)

ARCHIVED_PRODUCTS = Table(
    "archived_products",
    tuple(Field(field.name, field.type) for field in PRODUCTS.fields),
)

# Incoming tables reuse the fields of their target tables, so they inherit the same constraints.
SIGNUPS = Table(
    "signups",
    (
        _key("signup_id"),
        Field("batch_id", "bigint"),
        *map(USERS.field, ("name", "email", "password_hash", "country")),
        Field("submitted_at", TIMESTAMP_TYPE),
    ),
)

PRODUCT_FEED = Table(
    "product_feed",
    (
        _key("feed_id"),
        *map(PRODUCTS.field, ("sku", "category_id", "name")),
        replace(PRODUCTS.field("price"), arrives_as="decimal(14,3)"),
        PRODUCTS.field("stock"),
        Field("sent_at", TIMESTAMP_TYPE),
    ),
    redelivered=True,
)

PURCHASE_REQUESTS = Table(
    "purchase_requests",
    (
        _key("request_id"),
        ORDERS.field("user_id"),
        ORDER_LINES.field("product_id"),
        ORDERS.field("total"),
        Field("requested_at", TIMESTAMP_TYPE),
    ),
    redelivered=True,
)

STOCK_EDITS = Table(
    "stock_edits",
    (
        _key("edit_id"),
        Field("txn_id", "bigint"),
        ORDER_LINES.field("product_id"),
        replace(PRODUCTS.field("stock"), name="new_stock"),
        Field("edited_at", TIMESTAMP_TYPE),
    ),
)

REMOVAL_REQUESTS = Table(
    "removal_requests",
    (
        _key("request_id"),
        Field("kind", "string"),
        Field("order_id", "bigint"),
        Field("user_id", "bigint"),
        Field("product_id", "bigint"),
        Field("category_id", "bigint"),
        Field("requested_at", TIMESTAMP_TYPE),
    ),
    redelivered=True,
)

BULK_LINES = Table(
    "bulk_lines",
    (
        _key("line_id"),
        Field("table_name", "string"),
        Field("chunk_id", "bigint"),
        Field("row_no", "bigint"),
        Field("raw_text", "string"),
    ),
)

LEGACY_CATEGORIES = Table("legacy_categories", CATEGORIES.fields)

# Topological order: parents precede their children, and tables within a level are independent.
DEPENDENCY_LEVELS = ((USERS, CATEGORIES), (PRODUCTS, ORDERS), (ORDER_LINES, PAYMENTS))
STORED_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)
HISTORY_TABLES = (INACTIVE_USER_LOG, ARCHIVED_PRODUCTS)
INCOMING_TABLES = (
    SIGNUPS,
    PRODUCT_FEED,
    PURCHASE_REQUESTS,
    STOCK_EDITS,
    REMOVAL_REQUESTS,
    BULK_LINES,
    LEGACY_CATEGORIES,
)
TABLES = {
    table.name: table for table in (*STORED_TABLES, *HISTORY_TABLES, *INCOMING_TABLES)
}


def get_child_tables(table_name: str) -> list[tuple[Table, Field]]:
    """Return the stored tables that reference ``table_name``, each with its foreign key field."""
    return [
        (table, field)
        for table in STORED_TABLES
        for field in table.references
        if field.parent == table_name
    ]


def with_descendants(table_names: Iterable[str]) -> list[str]:
    """Return the given tables plus all stored tables that reference them, even transitively."""
    result = list(table_names)
    for table in STORED_TABLES:
        if table.name not in result and any(
            field.parent in result for field in table.references
        ):
            result.append(table.name)
    return result
