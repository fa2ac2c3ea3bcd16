"""Test that range-partitioned ordering matches a single window over each group."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmate.operators import ordering
from tests.comparing import assert_rows_equal, assert_df_equal, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUP_SIZES = {"a": 1, "hot": 100, "z": 4}


@pytest.fixture
def rows(spark):
    data = [(key, n) for key, size in GROUP_SIZES.items() for n in range(size)]
    return make_df(spark, "key string, n bigint", data)


def test_global_row_number(rows):
    order = [F.desc("n"), "key"]
    expected = rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    assert_df_equal(ordering.with_global_row_number(rows, order), expected)


def test_running_total(rows):
    assert_rows_equal(
        ordering.running_total(rows, ["key"], ["n"], F.col("n"), "total"),
        [
            (key, n, n * (n + 1) // 2)
            for key, size in GROUP_SIZES.items()
            for n in range(size)
        ],
    )


def test_prior_total_is_unaffected_by_later_nan(rows):
    query_times = rows.withColumnRenamed("n", "moment")
    events = query_times.withColumn(
        "amount", F.expr("if(moment = 70, double('NaN'), 1D)")
    )
    expected = [(key, n, n if n <= 70 else math.nan) for key, n in rows.collect()]
    assert_rows_equal(
        ordering.add_prior_total(query_times, events, ["key"], "amount"), expected
    )


def test_top_k_uses_salting_when_limit_is_too_large_to_push_down(spark):
    top_df = ordering.top_k(
        spark.range(5_000).withColumn("key", F.lit(0)), ["key"], ["id"], 1_500
    )
    assert_rows_equal(top_df, [(n, 0, n + 1) for n in range(1_500)])


@pytest.mark.parametrize("depth", [1, 3, 40])
def test_explode_lag_values_crosses_range_boundaries(rows, depth):
    expected = [
        (key, n, lag_value)
        for key, size in GROUP_SIZES.items()
        for n in range(size)
        for lag_value in range(max(0, n - depth), n)
    ]
    assert_rows_equal(
        ordering.explode_lag_values(rows, ["key"], ["n"], "n", depth), expected
    )


def test_value_ranges_cover_every_value_once(rows):
    assert ordering.split_value_ranges(rows, F.col("n"), 3) == [
        (0, 33),
        (34, 67),
        (68, 99),
    ]
    assert ordering.split_value_ranges(rows.filter("n = 0"), F.col("n"), 3) == [(0, 0)]
    assert ordering.split_value_ranges(rows.filter("n < 0"), F.col("n"), 3) == []
