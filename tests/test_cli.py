import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from shopmill import cli
from shopmill.sources.store import read_shop
from tests.support import columns, values, write_shop


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def parse_command_line(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_profile_option_overrides_environment_variable(monkeypatch):
    monkeypatch.setenv("SHOPMILL_PROFILE", "medium")
    assert parse_command_line("populate store").profile == "medium"
    assert parse_command_line("populate store --profile large").profile == "large"


def test_options_are_parsed_as_job_parameter_types():
    assert parse_command_line(
        "forecast_category_orders shop --start 2024-01-02"
    ).start == date(2024, 1, 2)
    assert parse_command_line(
        "truncate_tables shop --tables users payments"
    ).tables == ["users", "payments"]
    assert parse_command_line(
        "reprice_by_category shop --factor 1.05"
    ).factor == Decimal("1.05")
    assert parse_command_line("soft_delete_orders shop --order-ids 4 7").order_ids == [
        4,
        7,
    ]
    assert parse_command_line("price_tiers shop --low 9.99").low == Decimal("9.99")
    assert parse_command_line("archive_products shop --no-strict").strict is False
    assert (
        parse_command_line("run_maintenance_script shop --last-step 3").last_step == 3
    )
    assert (
        abs(
            parse_command_line("stock_cover shop").as_of - datetime.now()
        ).total_seconds()
        < 60
    )
    assert "reprice_by_category" in cli.build_parser().format_help()


def test_populate_creates_store_and_prints_report(spark, out_dir, capsys):
    assert cli.main(["populate", out_dir, "--profile", "medium", "--users", "2"]) == 0
    assert "medium load: 39 rows" in capsys.readouterr().out
    assert read_shop(spark, out_dir)["products"].count() == 5


def test_job_accepts_directory_and_as_of_options(spark, tmp_path, out_dir):
    order_times = [datetime(2020, 1, 1), datetime(2021, 1, 1)]
    data_dir = write_shop(
        tmp_path, shop_orders=columns(ordered_at=order_times, status=["PENDING"] * 2)
    )
    options = [
        "--out-dir",
        out_dir,
        "--as-of",
        "2021-06-01",
        "--save",
        f"{tmp_path}/result",
    ]
    assert cli.main(["cancel_stale_orders", data_dir, *options]) == 0
    for orders_df in (
        read_shop(spark, out_dir)["shop_orders"],
        spark.read.parquet(options[-1]),
    ):
        assert values(orders_df, "status") == ["CANCELLED", "PENDING"]


def test_appended_rows_continue_key_sequence_and_are_queryable(tmp_path, capsys):
    data_dir = write_shop(tmp_path, categories=[{"category_id": 7}])
    (tmp_path / "new.tsv").write_text("Fans\nMugs\n")
    assert (
        cli.main(
            [
                "append",
                data_dir,
                "categories",
                f"{data_dir}/new.tsv",
                "--fields",
                "name",
            ]
        )
        == 0
    )
    query = (
        "SELECT concat(category_id, name) FROM categories WHERE is_active ORDER BY 1"
    )
    assert cli.main(["sql", data_dir, query]) == 0
    assert re.findall(r"\d[A-Z]\w+", capsys.readouterr().out) == ["8Fans", "9Mugs"]


def test_failure_returns_exit_code_one(tmp_path, caplog):
    assert cli.main(["price_tiers", str(tmp_path)]) == 1
    assert "there is no table products" in caplog.text
