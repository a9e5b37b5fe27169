"""Generate a small, random shop dataset full of edge cases. All data is synthetic.

Only keys are guaranteed unique, and only required columns non-null. The data has orphaned foreign
keys, duplicates in unique columns, boundary values, skew (one key holds a third of the rows), ids
above 2^32, timestamps in a daylight-saving gap, and deliberately malformed bulk-load text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from shopmill.schema import PAYMENT_METHODS, STATUSES

TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2022-05-05 10:00:00",
        "2022-12-31 23:59:59.999999",
        "2023-01-01 00:00:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-03-09 12:00:00",
        "2024-03-10 02:30:00.500000",
        "2024-09-22 23:59:59",
        "2024-09-23 00:00:00",
        "2024-11-03 01:30:00",
        "2024-12-10 08:00:00",
        "2025-01-01 00:00:00",
    )
]
DELAYS = [
    timedelta(0),
    timedelta(seconds=1.9),
    timedelta(7),
    timedelta(7, 0, 1),
    timedelta(-1),
]

NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "",
    "Zoë 😀",
    'say "hi"',
    "a\tb",
    "two\nlines\r",
    "a\\b",
    "\\N",
]
LONG_TEXTS = ["x" * 151, "😀" * 50, "😀" * 51, "y" * 40 + " " * 120, "z" * 50 + " "]
BAD_EMAILS = [
    "",
    "a@x",
    "ñ@x.example",
    "a@x.example\n",
    " a@x.example",
    "a@x.example" + " " * 99,
]
EMAIL_DOMAINS = [
    "lunamail.example",
    "SolPost.Example",
    "mx.solpost.example",
    "lunamailxexample.test",
]
PRICES = ["10.95", "49.99", "50", "200", "200.01", "0.01"]
BAD_PRICES = [None, "0.004", "-1", "99999999.995"]
AMOUNTS = ["0", "0", "-5.50", "49.99", "400", "500", "600", "500.01", "5000"]

# Raw values for each bulk-load field type, as (valid, invalid).
FIELD_SAMPLES = {
    "name": (["Ana", "", '"q"', "NULL", "a\\b", "n" + " " * 200], ["\\N", "x" * 151]),
    "hash": (["not-a-hash"], ["\\N", "h" * 256]),
    "text": (["Peru", "", "\\N"], ["c" * 51]),
    "time": (
        ["2024-02-29", " 2024-03-10 02:30:00.5 ", "0001-01-01 23:59:59.999999", "\\N"],
        [
            "2023-02-29",
            "2024-1-1",
            "2024-01-01T10:00:00",
            "2024-01-01 24:00:00",
            "0000-01-01",
            "",
        ],
    ),
    "flag": (["true", "F", " t ", "FALSE", "\\N"], ["yes", "1", ""]),
    "price": (
        [
            "10",
            "+7.5",
            " 0.005 ",
            "99999999.994",
            "1." + "0" * 45 + "9",
            "0" * 45 + "3",
        ],
        [
            "0.004",
            "-1",
            "99999999.995",
            "9" * 45,
            "1e2",
            ".5",
            "5.",
            "12,50",
            "",
            "\\N",
        ],
    ),
    "amount": (
        ["10", "-4.995", "9999999999.994"],
        ["9999999999.995", "NaN", "$4", "\\N"],
    ),
    "count": (
        ["1", " +2 ", "007"],
        ["0", "-1", "1.0", "٣", "2147483647", "2147483648", "\\N"],
    ),
    "status": ([*STATUSES, "\\N"], ["paid", "PAID ", "PAID" + " " * 30, "S" * 21, ""]),
    "method": ([*PAYMENT_METHODS, "\\N"], ["CASH", "card", ""]),
    "parent": (
        ["1", "2", "+3", " 04", "\\N"],
        ["9", "15", "999", "guest", "9" * 19, ""],
    ),
}
LINE_TEMPLATES = {
    "users": ["name", "{}@shop.example", "hash", "time", "flag", "text"],
    "categories": ["Category {}", "text"],
    "products": ["parent", "name", "price", "count", "SKU-{}"],
    "shop_orders": ["parent", "time", "status", "amount"],
    "order_lines": ["parent", "parent", "count", "price"],
    "payments": ["+{}", "method", "amount"],
    "Users": ["name"],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows by table name, to be passed to ``write_shop``."""
    rng = random.Random(seed)
    choice = rng.choice

    def unique_keys(count: int) -> list[int]:
        sampled = rng.sample(range(-3, 2 * count), count)
        return [key + 2**33 if key % 5 == 0 else key for key in sampled]

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def maybe_edge_case(default, edge_cases: list):
        return choice(edge_cases) if rng.random() < 0.08 else default

    def foreign_key(parent_ids: list[int], nullable: bool = True):
        """Sample a key skewed to the first id, never from the last third; sometimes orphaned or null."""
        valid_id = (
            parent_ids[0]
            if rng.random() < 1 / 3
            else choice(parent_ids[: len(parent_ids) * 2 // 3])
        )
        return maybe_edge_case(valid_id, [777_777, None] if nullable else [777_777])

    def random_email() -> str:
        return maybe_edge_case(
            f"{choice('aA')}{rng.randrange(25)}@{choice(EMAIL_DOMAINS)}", BAD_EMAILS
        )

    def random_sku() -> str:
        return maybe_edge_case(
            f"SKU-{rng.randrange(60)}", ["", "sku-1", "SKU-1 ", "SKU-1" + " " * 20]
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    # Strict changes apply only when no foreign key is null, so odd seeds omit those nulls.
    allow_null_fks = seed % 2 == 0
    user_ids = unique_keys(30)
    category_ids = unique_keys(8)
    product_ids = unique_keys(45)
    order_ids = unique_keys(150)
    order_times = {order_id: choice(TIMES) for order_id in order_ids}
    return {
        "users": [
            dict(
                user_id=key,
                name=maybe_edge_case(choice(NAMES), LONG_TEXTS),
                email=random_email(),
                registered_at=maybe_null(choice(TIMES)),
                is_active=maybe_null(choice([True, False])),
                country=maybe_null(choice(["Peru", "peru", ""])),
            )
            for key in user_ids
        ],
        "categories": [
            dict(
                category_id=key,
                name=choice(["Mugs", "mugs", "Mugs ", "Gaming", "Toys", "Fans"]),
                description=maybe_null(
                    choice(["LUXURY", "plain\nnon-luxury", "Luxurious", ""])
                ),
                is_active=maybe_null(choice([True, False])),
            )
            for key in category_ids
        ],
        "products": [
            dict(
                product_id=key,
                category_id=foreign_key(category_ids, allow_null_fks),
                name=choice(NAMES),
                price=maybe_edge_case(choice(PRICES), ["0", "-3.05"]),
                stock=choice([-2, 0, 0, 0, 1, 4, 5, 9, 2**31 - 1]),
                sku=random_sku(),
                created_at=maybe_null(choice(TIMES[:3] + TIMES[-1:])),
            )
            for key in product_ids
        ],
        "shop_orders": [
            dict(
                order_id=key,
                user_id=foreign_key(user_ids, allow_null_fks),
                ordered_at=maybe_null(order_times[key]),
                status=maybe_null(
                    maybe_edge_case(choice(STATUSES), ["paid", "PAID ", ""])
                ),
                total=maybe_null(choice(AMOUNTS)),
            )
            for key in order_ids
        ],
        "order_lines": [
            dict(
                line_id=key,
                order_id=foreign_key(order_ids),
                product_id=foreign_key(product_ids),
                quantity=maybe_edge_case(choice([1, 2, 3]), [0, -4, 2**31 - 1]),
                subtotal=choice(AMOUNTS),
            )
            for key in unique_keys(600)
        ],
        "payments": [
            dict(
                payment_id=key,
                order_id=(order_id := foreign_key(order_ids)),
                paid_at=maybe_null(
                    order_times.get(order_id, TIMES[0]) + choice(DELAYS)
                ),
                method=maybe_null(
                    maybe_edge_case(choice(PAYMENT_METHODS), ["CASH", ""])
                ),
                amount=choice(AMOUNTS),
            )
            for key in unique_keys(100)
        ],
        "signups": [
            dict(
                signup_id=key,
                batch_id=rng.randrange(-2, 90),
                name=maybe_edge_case(choice(NAMES), [*LONG_TEXTS, None]),
                email=maybe_edge_case(random_email(), [None]),
                country=maybe_null(maybe_edge_case("Peru", LONG_TEXTS)),
            )
            for key in unique_keys(160)
        ],
        "product_feed": with_duplicates(
            [
                dict(
                    feed_id=key,
                    sku=maybe_edge_case(random_sku(), [None, "S" * 21]),
                    category_id=maybe_edge_case(
                        foreign_key(category_ids), [max(category_ids) + 1]
                    ),
                    name=maybe_edge_case(choice(NAMES), [*LONG_TEXTS, None]),
                    price=maybe_edge_case(choice(["5", "0.005", "10.945"]), BAD_PRICES),
                    stock=maybe_edge_case(choice([0, 3, 10]), [None, -1, 2**31 - 1]),
                )
                for key in unique_keys(120)
            ]
        ),
        "purchase_requests": with_duplicates(
            [
                dict(
                    request_id=key,
                    user_id=foreign_key(user_ids),
                    product_id=foreign_key(product_ids),
                    total=maybe_null(choice(AMOUNTS)),
                    requested_at=maybe_null(choice(TIMES)),
                )
                for key in unique_keys(200)
            ]
        ),
        "stock_edits": [
            dict(
                edit_id=key,
                txn_id=rng.randrange(70),
                product_id=foreign_key(product_ids),
                new_stock=maybe_edge_case(choice([0, 1, 1]), [None, -10]),
                edited_at=maybe_null(choice(TIMES)),
            )
            for key in unique_keys(200)
        ],
        "removal_requests": with_duplicates(
            [
                dict(
                    request_id=key,
                    kind=maybe_null(
                        choice(["cancel_order", "Delete_Order"])
                        if rng.random() < 0.3
                        else f"delete_{choice(['order', 'order', 'user', 'product', 'category'])}"
                    ),
                    order_id=foreign_key(order_ids),
                    user_id=foreign_key(user_ids),
                    product_id=foreign_key(product_ids),
                    category_id=foreign_key(category_ids),
                )
                for key in unique_keys(120)
            ]
        ),
        "bulk_lines": _generate_load_lines(rng),
        "legacy_categories": [
            dict(
                category_id=key,
                name=maybe_null(
                    choice([*NAMES, *LONG_TEXTS, "z" * 50, "Mugs", "Office"])
                ),
                description=maybe_null(choice(NAMES)),
            )
            for key in unique_keys(60)
        ],
    }


def _generate_load_lines(rng: random.Random) -> list[dict]:
    """Generate chunks with overlapping keys, injecting errors into some but never a table's first."""

    def generate_field(field_type: str, row_no: int, error_rate: float) -> str:
        is_invalid = rng.random() < error_rate
        if field_type in FIELD_SAMPLES:
            return rng.choice(FIELD_SAMPLES[field_type][is_invalid])
        return field_type.format(rng.randrange(1, 9) if is_invalid else row_no)

    lines = []
    for table_name, template in LINE_TEMPLATES.items():
        for chunk_id in range(24):
            first_row_no = rng.randrange(1, 40) if chunk_id else 1
            error_rate = rng.choice([0, 0, 0.05, 0.3]) if chunk_id else 0
            for row_no in range(first_row_no, first_row_no + 4):
                fields = [
                    generate_field(field_type, row_no, error_rate)
                    for field_type in template
                ]
                if rng.random() < error_rate / 2:
                    fields = rng.choice([fields[1:], [*fields, ""], [""]])
                if rng.random() < error_rate:
                    row_no = first_row_no
                line = dict(table_name=table_name, chunk_id=chunk_id, row_no=row_no)
                lines.append({**line, "raw_text": "\t".join(fields)})
    return rng.sample(lines, len(lines))
