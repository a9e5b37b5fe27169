"""Forecast daily orders per category as level x seasonality x weekday factor x category share.

Individual categories are too sparse to estimate these patterns, so level, seasonality and weekday
factors are estimated shop-wide and only the share is estimated per category.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from shopmill.functions.times import at, to_day
from shopmill.schema import Shop
from shopmill.sources.scratch import materialize

# Whole weeks, so that a one-year lag falls on the same weekday.
_YEAR_DAYS = 364
_RECENT_DAYS = 28

# Pseudo-count added to a ratio's numerator and denominator, shrinking it towards 1 on sparse data.
_PRIOR_ORDERS = 100


def forecast_category_orders(
    shop: Shop, start: date, days: int = 28, median: bool = True
) -> DataFrame:
    """Return ``category_id, order_day, actual, forecast`` from ``start`` on, using all earlier days.

    The median minimizes daily absolute error but is zero for categories with intermittent demand.
    Set ``median=False`` to get the mean, which can be summed across days.
    """
    demand = materialize(_daily_demand(shop, start, days))
    day, order_count = col("day"), col("orders")
    history = demand.filter(day < 0)
    # Collects only one row per day of history.
    daily_totals = dict(history.groupBy("day").agg(F.sum(order_count)).collect())
    shares = (
        history.filter(day >= -_YEAR_DAYS)
        .groupBy("category_id")
        .agg(
            _category_share(
                F.sum(order_count),
                F.sum(when(day >= -_RECENT_DAYS, order_count).otherwise(0)),
                daily_totals,
            )
        )
    )
    expected_totals = lit(_forecast_totals(daily_totals, days))
    mean = col("total") * zeroifnull("share")
    return (
        shop["categories"]
        .join(shares, "category_id", "left")
        .select(
            "category_id", "share", posexplode(expected_totals).alias("day", "total")
        )
        .join(demand.filter(day >= 0), ["category_id", "day"], "left")
        .select(
            "category_id",
            date_add(lit(start), day).alias("order_day"),
            zeroifnull(order_count).alias("actual"),
            (_poisson_median(mean) if median else mean).alias("forecast"),
        )
    )


def _daily_demand(shop: Shop, start: date, end_day: int) -> DataFrame:
    """Return ``category_id, day, orders`` before ``end_day``, with days as offsets from ``start``."""
    cutoff = datetime.combine(start, time()) + timedelta(end_day)
    orders = shop["shop_orders"].filter(col("ordered_at") < at(cutoff))
    day = datediff(to_day("ordered_at"), lit(start)).alias("day")
    return (
        shop["order_lines"]
        .join(shop["products"].dropna(subset="category_id"), "product_id")
        # Categories are pre-aggregated per order before the shuffle, which the next join reuses.
        .groupBy("order_id")
        .agg(collect_set("category_id").alias("categories"))
        .join(orders, "order_id")
        .select(explode("categories").alias("category_id"), day)
        .groupBy("category_id", "day")
        .agg(count("*").alias("orders"))
    )


def _forecast_totals(daily_totals: Mapping[int, int], days: int) -> list[float]:
    """Return the expected shop-wide demand for each day of the forecast horizon."""
    level = _sum_over_days(daily_totals, range(-_RECENT_DAYS, 0)) / _RECENT_DAYS
    first_day = min(daily_totals, default=0)
    # Offsets of the start date in prior years whose surrounding weeks are covered by the history.
    year_offsets = [
        day
        for day in range(-_YEAR_DAYS, first_day + _RECENT_DAYS - 1, -_YEAR_DAYS)
        if day + days <= 0
    ]
    orders_after = (
        sum(
            _sum_over_days(daily_totals, range(day, day + days)) for day in year_offsets
        )
        * _RECENT_DAYS
        / days
    )
    orders_before = sum(
        _sum_over_days(daily_totals, range(day - _RECENT_DAYS, day))
        for day in year_offsets
    )
    weekday_totals = [
        _sum_over_days(daily_totals, range(day - _YEAR_DAYS, 0, 7)) for day in range(7)
    ]
    weekday_factors = [
        _smoothed_ratio(total, sum(weekday_totals) / 7) for total in weekday_totals
    ]
    return [
        level * _smoothed_ratio(orders_after, orders_before) * weekday_factors[day % 7]
        for day in range(days)
    ]


def _category_share(
    annual_orders: Column, recent_orders: Column, daily_totals: Mapping[int, int]
) -> Column:
    """Return a category's share of orders over the past year, adjusted towards its recent share."""
    share = annual_orders / _sum_over_days(daily_totals, range(-_YEAR_DAYS, 0))
    drift = _smoothed_ratio(
        recent_orders, share * _sum_over_days(daily_totals, range(-_RECENT_DAYS, 0))
    )
    return (share * drift).alias("share")


def _poisson_median(mean: Column) -> Column:
    return (
        when(mean > 0.5, floor(mean + 1 / 3 - 0.02 / mean)).otherwise(0).cast("double")
    )


def _smoothed_ratio(observed, expected):
    return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)


def _sum_over_days(daily_totals: Mapping[int, int], days: range) -> int:
    return sum(daily_totals.get(day, 0) for day in days)
