"""Evaluate the models on held-out data and on small datasets with edge-case rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shopmill.models import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from shopmill.plans import AS_OF, predictions
from shopmill.sources.store import read_shop
from tests.support import query_result, columns, make_shop, collect_tuples, values

PURCHASES_SQL = """
    SELECT DISTINCT user_id, product_id, ordered_at < TIMESTAMP '2024-10-01'
    FROM order_lines JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL"""


def test_category_classifier_beats_majority_class_baseline(spark, sample_dir):
    products = predictions.predict_product_category(spark, sample_dir).toPandas()
    train, test = (
        products[products.data_split == split] for split in ("train", "test")
    )
    baseline_accuracy = (test.category_id == train.category_id.mode()[0]).mean()
    assert (test.category_id == test.predicted_category_id).mean() > max(
        0.7, 2 * baseline_accuracy
    )
    assert products.predicted_category_id.isin(train.category_id).all()


def test_classifier_ignores_held_out_labels_and_case_and_falls_back_to_majority_class(
    spark,
):
    products = columns(
        name=["red mug", "blue mug", "red fan", "", "FAN", "lamp", "lamp 7", "😀"],
        category_id=[1, 1, 2, 1, 9, 9, None, None],
    )
    shop = make_shop(spark, products=products)
    predicted = categories.predict_categories(shop["products"], col("category_id") == 9)
    assert values(predicted, "predicted_category_id") == [1, 1, 2, 1, 2, 1, 1, 1]


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored = predictions.predict_order_cancellation(spark, sample_dir).toPandas()
    n_pos = scored.cancelled.sum()
    n_neg = (~scored.cancelled).sum()
    auc = (scored.risk.rank()[scored.cancelled].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc > 0.65
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.02)


def test_cancellation_risk_scores_edge_case_orders_without_label_leakage(
    spark, awkward_dir
):
    shop = dict(read_shop(spark, awkward_dir))
    cutoff = datetime(2024, 7, 1)
    is_scored = (col("ordered_at").cast("date") >= cutoff.date()) & col(
        "status"
    ).isNotNull()
    risks = values(cancellations.score_orders(shop, cutoff), "risk")
    assert len(risks) == shop["shop_orders"].filter(is_scored).count()
    assert all(0 < risk < 1 for risk in risks)
    overridden_status = when(is_scored, "CANCELLED").otherwise(col("status"))
    shop["shop_orders"] = shop["shop_orders"].withColumn("status", overridden_status)
    assert values(cancellations.score_orders(shop, cutoff), "risk") == pytest.approx(
        risks
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_dir):
    buyers = predictions.segment_customers(spark, sample_dir).toPandas()
    features = np.c_[
        buyers.recency_days, np.log(buyers.order_count), np.log(buyers.spend.map(float))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


@pytest.mark.parametrize("buyers", [1, 3])
def test_identical_buyers_get_same_segment(spark, buyers):
    order = {"status": "PAID", "total": 5, "ordered_at": datetime(2024, 12, 30, 23)}
    orders = [{**order, "user_id": user_id} for user_id in (*range(buyers), None)]
    orders += [
        {**order, "user_id": 0, **overrides}
        for overrides in ({"total": 0}, {"ordered_at": None})
    ]
    result = segments.segment_customers(make_shop(spark, shop_orders=orders), AS_OF)
    assert collect_tuples(result) == [
        (user_id, 2, 1, 5, 0) for user_id in range(buyers)
    ]


def get_recommendations_and_purchases(spark, data_dir):
    result = predictions.recommend_products(spark, data_dir)
    recommended = defaultdict(list)
    train = defaultdict(set)
    test = defaultdict(set)
    for user, rank, product in collect_tuples(result):
        recommended[user].append(product)
        assert rank == len(recommended[user])
    for user, product, is_train in query_result(
        data_dir, result.limit(0), PURCHASES_SQL
    ):
        (train if is_train else test)[user].add(product)
    sold = set().union(*train.values())
    assert set(recommended) <= set(train)
    for user, bought in train.items():
        assert len(set(recommended[user]) & sold - bought) == len(recommended[user])
        assert len(recommended[user]) == min(10, len(sold - bought))
    return recommended, train, test


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommended, train, test = get_recommendations_and_purchases(spark, sample_dir)
    sold = set().union(*train.values())
    popular = sorted(
        sold, key=lambda item: (-sum(item in bought for bought in train.values()), item)
    )
    hits = baseline_hits = 0
    for user, bought in train.items():
        hits += len(test[user].intersection(recommended[user]))
        baseline_hits += len(
            test[user].intersection(
                [item for item in popular if item not in bought][:10]
            )
        )
    assert hits > 1.2 * baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PIECE", 7)
    recommended, _, _ = get_recommendations_and_purchases(spark, awkward_dir)
    assert min(map(len, recommended.values())) < 10


def test_forecast_beats_trailing_mean_baseline_and_reports_actuals(spark, sample_dir):
    evaluation_sql = """
        WITH demand AS (
            SELECT category_id, ordered_at::DATE AS order_day, count(DISTINCT order_id) AS orders
            FROM order_lines JOIN shop_orders USING (order_id) JOIN products USING (product_id)
            GROUP BY ALL
        ), recent AS (
            SELECT category_id, sum(orders) / 28 AS mean FROM demand
            WHERE order_day BETWEEN DATE '2024-11-06' AND DATE '2024-12-03' GROUP BY ALL
        )
        SELECT count(*), bool_and(actual = coalesce(orders, 0) AND forecast >= 0),
               sum(abs(actual - forecast)) / sum(abs(actual - coalesce(mean, 0)))
        FROM result LEFT JOIN demand USING (category_id, order_day)
        LEFT JOIN recent USING (category_id)"""
    result = predictions.forecast_category_orders(spark, sample_dir)
    [(row_count, all_rows_valid, relative_error)] = query_result(
        sample_dir, result, evaluation_sql
    )
    assert (row_count, all_rows_valid) == (56 * 28, True)
    assert relative_error < 0.9


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    start = date(2024, 12, 1)
    sundays = [datetime(2024, 12, 1) - timedelta(weeks=i) for i in range(1, 53)]
    timestamps = sundays * 70 + [datetime(2024, 12, 2)] * 500 + [None]
    shop = make_shop(
        spark,
        categories=[{}, {}],
        products=[{"category_id": 1}],
        shop_orders=columns(ordered_at=timestamps),
        order_lines=[
            {"order_id": i + 1, "product_id": 1} for i in range(len(timestamps))
        ],
    )
    sunday, monday, *no_sales_rows = collect_tuples(
        forecast.forecast_category_orders(shop, start, days=2)
    )
    assert sunday[2] == 0 and 55 <= sunday[3] <= 70
    assert monday[2] == 500 and monday[3] <= 2
    assert [row[2:] for row in no_sales_rows] == [(0, 0), (0, 0)]


def test_forecast_uses_fifth_year_of_history(spark):
    start = datetime(2024, 12, 1)

    def get_total_forecast(day_offsets: list[int]) -> float:
        shop = make_shop(
            spark,
            categories=[{}],
            products=[{"category_id": 1}],
            shop_orders=columns(
                ordered_at=[start + timedelta(offset) for offset in day_offsets]
            ),
            order_lines=[
                {"order_id": i + 1, "product_id": 1} for i in range(len(day_offsets))
            ],
        )
        forecast_df = forecast.forecast_category_orders(
            shop, start.date(), median=False
        )
        return sum(values(forecast_df, "forecast"))

    baseline = list(range(-1_900, 0))
    spike_five_years_ago = [-5 * 364 + 3] * 200
    assert get_total_forecast(
        baseline + spike_five_years_ago
    ) > 1.5 * get_total_forecast(baseline)
