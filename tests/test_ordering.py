"""Compare range-partitioned ordering with window functions, using a skewed group that spans partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_first,
    input_file_name,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shopmill.operators import ordering
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    hash_bucket = pmod(xxhash64("id"), lit(40))
    group = when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, hash_bucket % 13)
    amount = ((hash_bucket - 20) / 4).cast("decimal(12,2)")
    return spark.range(900).select("id", group.alias("group"), amount.alias("amount"))


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_partitioning(rows, partitions):
    order_by = [desc_nulls_first("group"), "id"]
    numbered = ordering.with_row_numbers(
        rows.repartition(partitions), order_by, "number", start=2**40
    )
    expected = rows.withColumn(
        "number", row_number().over(Window.orderBy(order_by)) + (2**40 - 1)
    )
    assert collect_tuples(numbered) == collect_tuples(expected)


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_totals_accumulate_across_range_partitions(rows, group_by):
    order_by = ["amount", "id"]
    totals = {"place": lit(1), "so_far": F.col("amount")}
    window = Window.partitionBy(group_by).orderBy(order_by)
    expected = rows.withColumns(
        {name: F.sum(col).over(window) for name, col in totals.items()}
    )
    assert collect_tuples(
        ordering.with_running_totals(rows, order_by, totals, group_by)
    ) == collect_tuples(expected)


@pytest.mark.parametrize(
    ("add", "shift"), [(ordering.with_previous, lag), (ordering.with_next, lead)]
)
def test_lag_and_lead_skip_partitions_emptied_by_filter(rows, add, shift):
    predicate = ~F.col("id").between(50, 850)
    partitioned_df = ordering.sort_into_ranges(rows, ["group", "id"]).filter(predicate)
    expected_col = (
        shift("id").over(Window.partitionBy("group").orderBy("id")).alias("other")
    )
    result = add(partitioned_df, ["group"], "id", "other")
    assert collect_tuples(result, "id", "other") == collect_tuples(
        rows.filter(predicate).select("id", expected_col)
    )


def test_skewed_group_spans_multiple_range_partitions(rows):
    skewed_df = ordering.sort_into_ranges(rows, ["group", "id"]).filter(
        F.col("group") == 7
    )
    assert skewed_df.select(input_file_name()).distinct().count() >= 3
