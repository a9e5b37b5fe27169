from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopmill.definitions import read_sql_definition
from shopmill.plans import AS_OF
from shopmill.schema import (
    BULK_LINES,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCT_FEED,
    PURCHASE_REQUESTS,
)
from shopmill.session import map_concurrently
from shopmill.sources import files
from shopmill.sources.store import open_store, read_shop
from shopmill.streaming import consumers, jobs
from shopmill.streaming.inputs import read_stream, replay_as_stream
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    columns,
    make_shop,
    collect_tuples,
    values,
    write_shop,
)

STREAMING_JOBS = [
    jobs.stream_purchases,
    jobs.stream_stock_upserts,
    jobs.stream_bulk_staging,
    jobs.stream_latest_orders,
    jobs.stream_category_revenue,
    jobs.stream_hourly_demand,
    jobs.stream_payment_matching,
]


def test_crashes_just_before_and_after_a_commit_change_nothing(
    spark, small_dir, tmp_path, monkeypatch
):
    publish = files.publish_text
    crashes = {job.__name__: ["before", "after"] for job in STREAMING_JOBS}

    def crashing(session, path, text):
        due = crashes[Path(path).parents[1].name]
        moment = due.pop(0) if due and 'batch 1"' in text else None
        if moment != "before":
            publish(session, path, text)
        if moment:
            raise OSError("power cut")

    def run_with_crashes(job):
        out_dir = str(tmp_path / job.__name__)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, small_dir, out_dir)
        return job(spark, small_dir, out_dir).toArrow()

    monkeypatch.setattr(files, "publish_text", crashing)
    for job, result in zip(
        STREAMING_JOBS,
        map_concurrently(spark, run_with_crashes, STREAMING_JOBS),
        strict=True,
    ):
        assert_matches_sql(result, read_sql_definition(job.__name__), small_dir)


def test_a_request_that_comes_again_after_a_restart_is_not_served_twice(
    spark, tmp_path, out_dir
):
    data_dir = write_shop(tmp_path / "shop", users=[{}], products=[{"stock": 3}])
    landing = str(tmp_path / "landing")
    for request_ids in ([1, 2, 2], [1, 3, 4]):
        arrivals = [
            dict(request_id=it, user_id=1, product_id=1, total=it) for it in request_ids
        ]
        requests = make_shop(spark, purchase_requests=arrivals)["purchase_requests"]
        requests.write.mode("append").parquet(landing)
        consumer = consumers.process_purchases(
            read_stream(spark, landing, PURCHASE_REQUESTS), AS_OF
        )
        consumer.catch_up(open_store(spark, data_dir, out_dir))
    shop = read_shop(spark, out_dir)
    assert collect_tuples(shop["shop_orders"], "order_id", "total") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert values(shop["purchase_outcomes"], "outcome") == ["accepted"] * 3 + [
        "out_of_stock"
    ]
    assert values(shop["products"], "stock") == [0]


def test_a_batch_that_sells_nothing_does_not_rewrite_the_products(
    spark, tmp_path, out_dir
):
    requests = [{"user_id": 1, "product_id": 1}]
    data_dir = write_shop(
        tmp_path / "shop",
        users=[{}],
        products=[{"stock": 0}],
        purchase_requests=requests,
    )
    assert collect_tuples(jobs.stream_purchases(spark, data_dir, out_dir)) == [
        (1, 0, 0, 1, 0)
    ]
    before, after = (
        read_shop(spark, folder).folders("products") for folder in (data_dir, out_dir)
    )
    assert after == before


@pytest.mark.parametrize("one_file", [True, False])
def test_rows_added_between_two_runs_are_taken_in(spark, small_dir, tmp_path, one_file):
    streamed = (
        BULK_LINES,
        ORDER_LINES,
        ORDERS,
        PAYMENTS,
        PRODUCT_FEED,
        PURCHASE_REQUESTS,
    )

    def run(job):
        return job(
            spark, str(tmp_path), f"{tmp_path}/{job.__name__}", batches=1
        ).toArrow()

    for sixths in (range(4), range(4, 6)):
        for table in INPUT_TABLES:
            path = tmp_path / f"{table.name}.parquet"
            rows = pq.read_table(f"{small_dir}/{path.name}")
            sixth = len(rows) // 6 + 1
            if table not in streamed:
                pq.write_table(rows, path)
            elif one_file:
                pq.write_table(rows[: sixth * sixths.stop], path)
            else:
                path.mkdir(exist_ok=True)
                for part in sixths:
                    pq.write_table(
                        rows.slice(part * sixth, sixth), path / f"{part}.parquet"
                    )
        results = map_concurrently(spark, run, STREAMING_JOBS)
    for job, result in zip(STREAMING_JOBS, results, strict=True):
        assert_matches_sql(result, read_sql_definition(job.__name__), small_dir)


def test_a_back_dated_payment_reads_only_its_own_days(
    spark, empty_dir, tmp_path, out_dir
):
    days = [AS_OF - timedelta(number) for number in range(40)]
    shop = make_shop(
        spark,
        shop_orders=columns(ordered_at=days),
        payments=columns(order_id=[1, 31], paid_at=[days[0], days[28]]),
    )

    def deliver(table):
        shop[table.name].write.mode("append").parquet(f"{tmp_path}/{table.name}")
        streams = [
            read_stream(spark, f"{tmp_path}/{it.name}", it) for it in (ORDERS, PAYMENTS)
        ]
        consumers.match_payments(*streams).catch_up(
            open_store(spark, empty_dir, out_dir)
        )

    (tmp_path / PAYMENTS.name).mkdir()
    deliver(ORDERS)
    # Corrupted on purpose: the batch fails if it opens any day that neither payment can match.
    folders = sorted(
        Path(out_dir, "_arrivals", "orders").glob("period=*"), reverse=True
    )
    assert len(folders) == len(days)
    for folder in (*folders[8:28], *folders[36:]):
        for file in folder.glob("*.parquet"):
            file.write_text("unreadable")
    deliver(PAYMENTS)
    assert values(read_shop(spark, out_dir)["payment_matches"], "order_id") == [1, 31]


def test_a_running_consumer_picks_up_files_as_they_land(
    spark, empty_dir, tmp_path, out_dir
):
    landing = tmp_path / "landing"
    store = open_store(spark, empty_dir, out_dir)
    landing.mkdir()
    consumer = consumers.track_latest_orders(read_stream(spark, str(landing), ORDERS))
    query = consumer.start(store, every="100 milliseconds")
    try:
        for order_id, year in ((1, 2024), (2, 2020)):
            order = {"order_id": order_id, "ordered_at": AS_OF.replace(year=year)}
            orders = make_shop(spark, shop_orders=[order])["shop_orders"]
            orders.write.mode("append").parquet(str(landing))
            query.processAllAvailable()
    finally:
        query.stop()
    latest = consumers.latest_orders(read_shop(spark, out_dir))
    assert collect_tuples(latest, "order_count", "order_id") == [(2, 1)]


def test_a_batch_of_orders_writes_only_the_users_it_changes(spark, small_dir, out_dir):
    store = open_store(spark, small_dir, out_dir)
    orders = store.current["shop_orders"]
    consumers.track_latest_orders(
        replay_as_stream(store, ORDERS, orders, batches=4)
    ).catch_up(store)
    assert store.current.marks["last batch of latest_orders"] == 3
    published = store.commit("publish", consumers.publish_latest_orders(store.current))
    latest = published["latest_orders"].toArrow()
    assert_matches_sql(latest, read_sql_definition("stream_latest_orders"), small_dir)
    one_more = make_shop(spark, shop_orders=[{"order_id": -1, "user_id": -1}])[
        "shop_orders"
    ]
    consumers.track_latest_orders(replay_as_stream(store, ORDERS, one_more)).catch_up(
        store
    )
    assert store.current.folders("latest_orders") == published.folders("latest_orders")
    assert values(store.current["latest_order_changes"], "user_id") == [-1]
    assert consumers.latest_orders(store.current).count() == len(latest) + 1
