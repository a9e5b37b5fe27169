from datetime import datetime

from shopmill.definitions import read_sql_definition
from shopmill.plans.maintenance import run_maintenance_script
from shopmill.schema import HISTORY_TABLES, STORED_TABLES
from shopmill.sources.store import Store, read_shop
from tests.support import assert_matches_sql, collect_tuples, values, write_shop


def test_restart_skips_completed_steps(spark, small_dir, out_dir):
    assert run_maintenance_script(spark, small_dir, out_dir, last_step=5).count() == 5
    run_maintenance_script(spark, small_dir, out_dir, as_of=datetime(2030, 1, 1))
    steps = run_maintenance_script(spark, small_dir, out_dir)
    assert_matches_sql(
        steps.toArrow(), read_sql_definition("run_maintenance_script"), small_dir
    )
    store = Store(spark, out_dir)
    assert store.version == 12
    assert all(
        table.name in store.current for table in (*STORED_TABLES, *HISTORY_TABLES)
    )
    next_run = run_maintenance_script(
        spark, small_dir, out_dir, datetime(2030, 1, 1), last_step=1
    )
    [log_entry] = next_run.collect()
    assert log_entry.rows_after == 2 * log_entry.rows_changed > 0


def test_rejected_step_does_not_block_later_steps(spark, tmp_path, out_dir):
    data_dir = write_shop(
        tmp_path,
        categories=[{"description": "luxury"}],
        products=[{"category_id": 1, "price": 99_999_999, "stock": 1}],
    )
    rows_changed = values(
        run_maintenance_script(spark, data_dir, out_dir), "rows_changed"
    )
    assert rows_changed == [0, 2, 0, 0, 0, 1, 0, 0, 2, 0, 0, 0]
    assert collect_tuples(read_shop(spark, out_dir)["products"], "price", "stock") == [
        (99_999_999, 51)
    ]
