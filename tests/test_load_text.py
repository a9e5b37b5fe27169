"""Tests for text loading. All input lines, including the malformed ones, are synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from shopmill.change import ChangeRefused
from shopmill.operators.conform import conform_lines, fill_missing_columns
from shopmill.plans import AS_OF, load_text
from shopmill.schema import CATEGORIES, ORDER_LINES, ORDERS, STORED_TABLES, USERS
from shopmill.sources.load_files import read_load_files, write_load_files
from shopmill.sources.store import Transaction, Store, read_shop
from tests.support import (
    columns,
    make_load_lines,
    make_shop,
    settings,
    collect_tuples,
    values,
    write_shop,
)


def conform_texts(spark, table, *texts, fields=()):
    lines = make_shop(spark, bulk_lines=make_load_lines(table.name, *texts))[
        "bulk_lines"
    ]
    return conform_lines(lines, table, fields).drop("line")


def write_files(directory: Path, **contents: str) -> None:
    directory.mkdir(parents=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())


def test_distinguishes_null_empty_and_quoted_fields(spark):
    df = conform_texts(
        spark, USERS, "\\N", "", '"q"', "NULL", "a\\b", fields=["country"]
    )
    assert values(df, "country") == [None, "", '"q"', "NULL", "a\\b"]


def test_reports_first_violated_rule_per_field(spark):
    errors_by_line = {
        "1\t1\t2\t0.005": None,
        "1\t1\t2": "*:format",
        "x\t1\t\\N\t1e3": "order_id:type,quantity:required,unit_price:type",
        "1\t1\t0\t99999999.995": "quantity:range,unit_price:fits",
        "1\t1\t2147483648\t1": "quantity:type",
        "1\t1\t2147483647\t5": "subtotal:fits",
    }
    assert values(conform_texts(spark, ORDER_LINES, *errors_by_line), "faults") == list(
        errors_by_line.values()
    )


def test_rejects_malformed_emails(spark):
    emails = ["a+b@x.example", "a@x", "ñ@x.example", "a@x.example\n"]
    lines = [f"Ana\t{email}\tnot-a-hash" for email in emails]
    df = conform_texts(spark, USERS, *lines, fields=["name", "email", "password_hash"])
    assert values(df, "faults") == [None] + ["email:email"] * 3


def test_applies_defaults_to_omitted_columns_and_preserves_explicit_nulls(spark):
    omitted = fill_missing_columns(
        conform_texts(spark, ORDERS, "\\N", fields=["total"]), ORDERS, AS_OF
    )
    assert collect_tuples(omitted, *ORDERS.columns) == [
        (1, None, AS_OF, "PENDING", None)
    ]
    explicit = fill_missing_columns(
        conform_texts(spark, ORDERS, "\\N", fields=["status"]), ORDERS, AS_OF
    )
    assert collect_tuples(explicit, "status", "total") == [(None, Decimal("0.00"))]


@pytest.mark.parametrize("extra", ["subtotal", "line_id", "quantity", "colour"])
def test_field_list_rejects_derived_key_duplicate_and_unknown_columns(
    spark, empty_dir, extra
):
    with pytest.raises(ValueError, match=extra):
        load_text.conform_order_lines(
            spark, empty_dir, fields=[*ORDER_LINES.load_fields, extra]
        )


def test_strict_load_fails_on_invalid_line_and_writes_nothing(spark, tmp_path, out_dir):
    valid_line = "Ana\tana@shop.example\tnot-a-hash\t2024-02-29\tT\t"
    write_files(
        tmp_path / "users",
        part=f"{valid_line}\r\n{valid_line.replace('2024', '2023')}\n",
    )
    with pytest.raises(ChangeRefused, match="registered_at:type"):
        load_text.load_tsv_users(spark, str(tmp_path), out_dir, strict=True)
    assert not Path(out_dir).exists()
    permissive_df = load_text.load_tsv_users(spark, str(tmp_path), out_dir)
    assert collect_tuples(
        permissive_df, "user_id", "parsed", "registered_at", "country"
    ) == [
        (1, True, datetime(2024, 2, 29), ""),
        (2, False, None, None),
    ]


def test_line_numbers_follow_file_order_regardless_of_input_splits(spark, tmp_path):
    files = {"a": range(1, 4), "b (2) 100% é": range(4, 900), "c": range(900, 1000)}
    contents = {
        name: "".join(f"{i}\n" for i in numbers) for name, numbers in files.items()
    }
    write_files(tmp_path / "categories", **contents)
    write_files(tmp_path / "users", a="1\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = read_load_files(spark, str(tmp_path))
    expected = [
        (i, str(i), chunk)
        for chunk, numbers in enumerate(files.values(), 1)
        for i in numbers
    ]
    assert collect_tuples(lines, "row_no", "raw_text", "chunk_id") == [
        (1, "1", 1),
        *expected,
    ]
    assert len(set(values(lines, "line_id"))) == 1000


def test_keyed_line_with_unparseable_key_is_a_format_error(spark, tmp_path):
    write_files(tmp_path / "order_lines", a="7\t1\t1\t1\t5\nseven\t1\t1\t5\n\n")
    df = conform_lines(read_load_files(spark, str(tmp_path), keyed=True), ORDER_LINES)
    assert collect_tuples(df, "line_id", "faults") == [
        (7, None),
        (None, "*:format"),
        (None, "*:format"),
    ]


@pytest.mark.parametrize(("text", "fault"), [("\\N", "required"), ("Mugs", "unique")])
def test_append_fails_on_single_invalid_line(spark, tmp_path, text, fault):
    store = Store(spark, write_shop(tmp_path, categories=[{"name": "Mugs"}]))
    write_files(tmp_path / "new", part=f"Fans\n{text}\n")
    with pytest.raises(ChangeRefused, match=fault):
        load_text.append_file(store, CATEGORIES, f"{tmp_path}/new", ["name"])
    assert values(read_shop(spark, store.root)["categories"], "name") == ["Mugs"]


def test_export_sanitizes_delimiters_in_values(spark, tmp_path):
    data_dir = write_shop(tmp_path, categories=[{"name": "a\tb\nc\\d\r"}])
    assert values(load_text.export_tsv(spark, data_dir), "line_text") == [
        "1\ta b cd \t\\N"
    ]


def test_export_and_load_round_trip(spark, out_dir):
    orders = [
        {
            "order_id": 2**40,
            "ordered_at": datetime(2024, 3, 10, 2, 30, 0, 120),
            "total": "-0.10",
        },
        {"user_id": 3, "ordered_at": datetime(987, 6, 5), "status": "PAID"},
    ]
    shop = make_shop(spark, shop_orders=orders)
    write_load_files(shop, out_dir, [ORDERS], chunk_lines=1)
    loaded = conform_lines(read_load_files(spark, out_dir, keyed=True), ORDERS)
    assert collect_tuples(loaded, *ORDERS.columns) == collect_tuples(
        shop["shop_orders"]
    )


def test_restore_preserves_all_stored_values(spark, small_dir, out_dir):
    for summary in load_text.restore_from_export(spark, small_dir, out_dir).collect():
        assert summary.rows_restored == summary.rows_exported > 0
        assert summary.rows_rejected == summary.rows_differing == 0
        assert summary.money_restored == summary.money_exported
    original = read_shop(spark, small_dir)
    restored = read_shop(spark, out_dir)
    assert all(
        collect_tuples(restored[table.name]) == collect_tuples(original[table.name])
        for table in STORED_TABLES
    )


def test_restore_rejects_only_orphan_row_and_its_children(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        users=columns(name=["\\N", "a\tb\r\n+%41\\ é"]),
        shop_orders=columns(user_id=[1, 99, 2]),
        order_lines=columns(order_id=[1, 2, 2, 3], subtotal=[10, 10, 10, 77]),
        payments=columns(order_id=[2, 3], external_ref=["", "TXN-1"]),
    )
    summary_columns = ("table_name", "rows_restored", "rows_rejected", "rows_differing")
    assert collect_tuples(
        load_text.restore_from_export(spark, data_dir), *summary_columns
    ) == [
        ("categories", 0, 0, 0),
        ("order_lines", 2, 2, 1),
        ("payments", 1, 1, 0),
        ("products", 0, 0, 0),
        ("shop_orders", 2, 1, 0),
        ("users", 2, 0, 0),
    ]


def test_restore_stages_rows_once_without_shuffling_them(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_shop(
        tmp_path,
        products=[{}],
        shop_orders=[{}],
        order_lines=[{"order_id": 1, "product_id": 1}],
    )
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    written_columns = []

    def spy_write(df):
        written_columns.extend(df.columns)
        df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        load_text.restore_from_export(spark, data_dir)
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert shuffle_inputs
    assert not re.findall("unit_price|raw_text", shuffle_inputs)
    # One write for the staging copy and one for the restored table.
    assert written_columns.count("unit_price") == 2


def test_failed_restore_leaves_store_version_unchanged(spark, tmp_path, monkeypatch):
    data_dir = write_shop(tmp_path, users=[{}], payments=[{}])
    original_replace = Transaction.replace

    def failing_replace(transaction, name, rows):
        if name == "payments":
            raise OSError("disk full")
        return original_replace(transaction, name, rows)

    monkeypatch.setattr(Transaction, "replace", failing_replace)
    with pytest.raises(OSError, match="disk full"):
        load_text.restore_from_export(spark, data_dir, data_dir)
    assert Store(spark, data_dir).version == 0


def test_append_resolves_foreign_keys_to_existing_and_new_parents(
    spark, tmp_path, out_dir
):
    data_dir = write_shop(
        tmp_path / "shop", categories=[{"category_id": 7, "name": "Mugs"}]
    )
    write_files(tmp_path / "categories", part="Fans\nMugs\n\\N\n")
    write_files(
        tmp_path / "products", part="F-1\t1\tFan\t5\nM-1\t2\tMug\t5\nX-1\t3\tLost\t5\n"
    )
    base_columns = (
        "categories.name products.sku products.category_id products.name products.price"
    )

    def run_append(*extra_columns, **options):
        text_options = {
            "text_dir": str(tmp_path),
            "columns": [*base_columns.split(), *extra_columns],
        }
        return load_text.append_text(
            spark, data_dir, out_dir, **text_options, **options
        )

    for invalid_column in ("order_lines.subtotal", "users.age", "guests.name"):
        with pytest.raises(ValueError, match="derived|has no column|no stored table"):
            run_append(invalid_column)
    with pytest.raises(ChangeRefused):
        run_append(strict=True)
    assert Store(spark, out_dir).version == 0
    run_append()
    shop = read_shop(spark, out_dir)
    assert collect_tuples(shop["products"], "sku", "category_id", "stock") == [
        ("F-1", 8, 0),
        ("M-1", 7, 0),
    ]
    assert collect_tuples(shop["rejected_lines"], "reason") == [
        ("bad_row",),
        ("orphan",),
    ]
