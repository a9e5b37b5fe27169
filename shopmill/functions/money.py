"""Exact decimal aggregations for monetary amounts, with no floating-point arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shopmill.schema import MONEY_SUM_TYPE


def money_sum(amount: Column | str) -> Column:
    """Sum a group's amounts. Returns null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_SUM_TYPE)


def mean_exceeds(amount: Column | str, threshold: Decimal | int) -> Column:
    """Check if a group's mean exceeds ``threshold``, avoiding division. False if no amounts."""
    return coalesce(F.sum(amount) > count(amount) * lit(Decimal(threshold)), lit(False))
