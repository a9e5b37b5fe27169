"""Bulk load tests. All input lines, including the corrupt ones, are synthetic."""

from decimal import Decimal

import pytest

from shopmill.operators.statistics import count_rows_by_table
from shopmill.operators.validation import validate
from shopmill.plans import AS_OF, bulk_load
from shopmill.plans.load_report import LoadReport
from shopmill.schema import BULK_LINES
from shopmill.sources import files
from shopmill.sources.store import Store, read_shop
from tests.support import make_load_lines, collect_tuples, values, write_shop

LINES = [
    *make_load_lines("categories", "Mugs\t\\N", "no description field", chunk_id=1),
    *make_load_lines("categories", "Mugs\t\\N", "Fans\tmended", chunk_id=2),
    *make_load_lines("categories", "Mugs\tsent again", chunk_id=3, first_row=3),
    *make_load_lines("products", "2\tFan\t4.995\t1\tF-1", chunk_id=1),
    *make_load_lines("products", "3\tMug\t1\t1\tM-1", chunk_id=2, first_row=2),
    *make_load_lines("order_lines", "\\N\t1\t3\t5", chunk_id=1),
]
EXPECTED_LEDGER = [
    ("categories", 1, 2, "bad_row"),
    ("categories", 2, 2, "loaded"),
    ("categories", 3, 1, "duplicate"),
    ("order_lines", 1, 1, "loaded"),
    ("products", 1, 1, "loaded"),
    ("products", 2, 1, "orphan"),
]


def test_load_overwrites_tables_and_quarantines_rejected_chunks(spark, tmp_path):
    data_dir = write_shop(tmp_path, users=[{}], products=[{}], bulk_lines=LINES)
    assert (
        collect_tuples(bulk_load.bulk_load_shop(spark, data_dir, data_dir))
        == EXPECTED_LEDGER
    )
    shop = read_shop(spark, data_dir)
    assert shop["users"].isEmpty()
    assert collect_tuples(shop["categories"]) == [
        (1, "Mugs", None, True),
        (2, "Fans", "mended", True),
    ]
    assert collect_tuples(shop["products"]) == [
        (1, 2, "Fan", Decimal("5.00"), 1, "F-1", AS_OF)
    ]
    assert values(shop["order_lines"], "subtotal") == [15]
    assert collect_tuples(
        shop["load_quarantine"], "line_id", "raw_text", "outcome", "faults"
    ) == [
        (1, LINES[0]["raw_text"], "bad_row", None),
        (2, LINES[1]["raw_text"], "bad_row", "*:format"),
        (5, LINES[4]["raw_text"], "duplicate", None),
        (7, LINES[6]["raw_text"], "orphan", None),
    ]
    report = shop.marks["last load"]
    assert sum(report["rows"].values()) == 4
    assert min(report["seconds"], report["rows_per_second"], report["size_mib"]) > 0


def test_resumed_load_ignores_uncommitted_files(spark, tmp_path, out_dir, monkeypatch):
    lines_df = read_shop(spark, write_shop(tmp_path, bulk_lines=LINES))["bulk_lines"]

    def run_load(**options):
        return bulk_load.load_chunks(
            Store(spark, out_dir), lines_df, AS_OF, "night", **options
        )

    def simulate_crash(*_):
        raise OSError("power cut")

    assert (
        collect_tuples(run_load(commits_per_table=2, stop_after=1))
        == EXPECTED_LEDGER[:2]
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(files, "publish_text", simulate_crash)
        run_load()
    assert collect_tuples(run_load()) == EXPECTED_LEDGER
    loaded_store = Store(spark, out_dir)
    assert sum(count_rows_by_table(loaded_store.current).values()) == 4
    assert loaded_store.current["load_quarantine"].count() == 4
    run_load()
    assert Store(spark, out_dir).version == loaded_store.version


def test_row_counts_reconcile_and_loaded_tables_pass_validation(
    spark, small_dir, out_dir
):
    bulk_load.bulk_load_quarantine(spark, small_dir, out_dir)
    lines_df = read_shop(spark, small_dir)["bulk_lines"]
    shop = read_shop(spark, out_dir)
    quarantined_df = shop["load_quarantine"].select(BULK_LINES.columns)
    assert quarantined_df.exceptAll(lines_df).isEmpty()
    assert (
        sum(count_rows_by_table(shop).values()) + quarantined_df.count()
        == lines_df.count()
    )
    assert validate(shop).isEmpty()


def test_throughput_is_zero_when_elapsed_time_is_zero():
    assert LoadReport("bulk", {"users": 5}, seconds=0, size_mib=1).rows_per_second == 0
    assert (
        LoadReport("bulk", {"users": 5}, seconds=2, size_mib=1).rows_per_second == 2.5
    )


def test_failure_before_first_commit_preserves_existing_data(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    data_dir = write_shop(tmp_path, users=[{}], bulk_lines=LINES)
    monkeypatch.setattr(bulk_load, "decide_batches", simulate_crash)
    with pytest.raises(OSError, match="power cut"):
        bulk_load.bulk_load_shop(spark, data_dir, data_dir)
    assert read_shop(spark, data_dir)["users"].count() == 1
