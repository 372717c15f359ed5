"""Tests that skew-safe operators match their native Spark equivalents and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    rank,
    reverse,
    shiftright,
)

from racelake.operators import joins, ordered
from racelake.operators.joins import FanOutJoin, skew_join
from racelake.operators.ordered import Ordering
from racelake.operators.pairs import tiled_join
from racelake.session import SHUFFLE_PARTITIONS_KEY, overriding
from tests.support import LARGE_DATA_CONF, make_df, largest_task_share, rows

LEFT_ROWS = [
    ("a", 1, 1),
    ("b", 1, 1),
    ("c", 1, None),
    ("d", None, None),
    ("e", 2, 2),
    ("f", 3, 3),
]
RIGHT_ROWS = [
    (1, 1, "x"),
    (1, 1, "y"),
    (1, None, "z"),
    (None, None, "n"),
    (3, 3, None),
    (4, 4, "w"),
]


@pytest.fixture
def sides(spark):
    return make_df(spark, "name string, a bigint, b int", LEFT_ROWS), make_df(
        spark, "a int, b int, tag string", RIGHT_ROWS
    )


@pytest.fixture(scope="module")
def series(spark):
    """Return a DataFrame with skewed keys, block sizes from one row to dozens, and null keys and values."""
    choice = random.Random(3).choice
    values = [
        (
            choice((1, 1, 1, 2, 3, None)),
            choice((0, 0, 0, 5, 5, *range(20))),
            step,
            choice((None, None, *range(-5, 9))),
        )
        for step in range(600)
    ]
    return make_df(
        spark, "key int, block int, step int, value int", values
    ).repartition(5)


def make_skewed_df(spark, num_rows=120_000):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(sides, how):
    left_df, right_df = sides
    joined_df = skew_join(left_df, right_df, ["a", "b"], how)
    assert joined_df.columns[:3] == left_df.columns
    assert rows(joined_df) == rows(
        left_df.join(right_df, ["a", "b"], how), *joined_df.columns
    )


@pytest.mark.parametrize("matches_per_piece", [8, 0.25])
def test_fan_out_join_matches_left_join(sides, monkeypatch, matches_per_piece):
    monkeypatch.setattr(joins, "MATCHES_PER_PIECE", matches_per_piece)
    left_df, right_df = sides
    joined_df = FanOutJoin(
        ["a", "b"], right_df.withColumn("row_id", col("tag"))
    ).left_join(left_df)
    assert rows(joined_df) == rows(skew_join(left_df, right_df, ["a", "b"], "left"))


@pytest.mark.parametrize("matches_per_piece", [1000, 8, 0.5])
def test_multi_way_fan_out_join_matches_chained_left_joins(
    series, monkeypatch, matches_per_piece
):
    monkeypatch.setattr(joins, "MATCHES_PER_PIECE", matches_per_piece)
    left_df = series.where("step < 12").selectExpr("key + step % 2 AS key", "step")
    first_df = series.where("step < 50 AND key <> 2").select("key", "value")
    second_df = series.where("step < 30 AND key <> 3").selectExpr(
        "step AS row_id", "block", "key"
    )
    counts_df = series.groupBy("key").count()
    expected_df = (
        left_df.join(first_df, "key", "left")
        .join(second_df.drop("row_id"), "key", "left")
        .join(counts_df, "key", "left")
    )
    actual_df = FanOutJoin(["key"], first_df, second_df, unique=[counts_df]).left_join(
        left_df
    )
    assert actual_df.columns == expected_df.columns and rows(actual_df) == rows(
        expected_df
    )


def test_skew_join_distributes_hot_key_unlike_native_join(spark):
    skewed_df = make_skewed_df(spark)
    min_values_df = skewed_df.groupBy("key").agg(F.min("value").alias("smallest"))
    with overriding(spark, LARGE_DATA_CONF):
        assert largest_task_share(skewed_df.join(min_values_df, "key", "left")) > 0.5
        assert (
            largest_task_share(skew_join(skewed_df, min_values_df, "key", "left"))
            < 0.15
        )


def test_fan_out_join_distributes_right_side_hot_key(spark):
    keys_df = spark.range(120_000).toDF("key")
    right_df = make_skewed_df(spark).withColumn("row_id", col("value"))
    with overriding(spark, LARGE_DATA_CONF | {SHUFFLE_PARTITIONS_KEY: "16"}):
        assert largest_task_share(skew_join(keys_df, right_df, "key", "left")) > 0.33
        assert (
            largest_task_share(FanOutJoin(["key"], right_df).left_join(keys_df)) < 0.1
        )


def test_multi_way_fan_out_join_distributes_left_side_hot_key(spark):
    first_df, second_df = (
        spark.range(120_000).selectExpr("id AS key", f"id AS {name}")
        for name in ("first", "second")
    )
    with overriding(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(
                FanOutJoin(["key"], first_df, second_df).left_join(
                    make_skewed_df(spark)
                )
            )
            < 0.15
        )


@pytest.mark.parametrize("reach", [1, 4])
def test_lookback_measures_match_native_window(series, reach):
    def build_measures(window):
        return {
            "lagged": lag("value", reach).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
        }

    actual_df = ordered.with_lookback_measures(
        series, Ordering(["key"], ["block"], ["step"]), reach, build_measures
    )
    assert rows(actual_df) == rows(
        series.withColumns(
            build_measures(Window.partitionBy("key").orderBy("block", "step"))
        )
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_native_windows(series, keys):
    actual_df = ordered.with_running_measures(
        series,
        Ordering(keys, ["block"], ["step"]),
        total=ordered.sum_before("value"),
        last=ordered.last_before("value"),
        least=ordered.running_min("value"),
        latest=ordered.last_n_before("value", 4),
    )
    running_window = Window.partitionBy(*keys).orderBy("block", "step")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    total = coalesce(F.sum("value").over(preceding_window), lit(0))
    last = F.last("value", ignorenulls=True).over(preceding_window)
    latest = F.slice(reverse(collect_list("value").over(preceding_window)), 1, 4)
    assert rows(actual_df) == rows(
        series.select("*", total, last, F.min("value").over(running_window), latest)
    )


def test_rank_over_sampled_ranges_gives_ties_equal_rank(series):
    bucketed_df, ordering = ordered.build_range_ordering(series, ["key"], ["value"])
    actual_df = ordered.with_running_measures(
        bucketed_df, ordering, rank=ordered.running_rank()
    )
    expected_df = series.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_ordered_measures_distribute_hot_key(spark):
    ordering = Ordering(["key"], [shiftright("value", 56)], ["value"])
    with overriding(spark, LARGE_DATA_CONF):
        lagged_df = ordered.with_lookback_measures(
            make_skewed_df(spark),
            ordering,
            1,
            lambda window: {"previous": lag("value").over(window)},
        )
        assert largest_task_share(lagged_df) < 0.2
        assert (
            largest_task_share(
                ordered.with_running_measures(
                    make_skewed_df(spark), ordering, rank=ordered.running_rank()
                )
            )
            < 0.2
        )


@pytest.mark.parametrize("tile_side", [1, 7, 1000])
def test_tiled_join_matches_inner_join(series, tile_side):
    left_df = series.where("step < 60").select("step", "key")
    right_df = series.where("step < 90").select("key", "value")
    assert rows(tiled_join(left_df, right_df, ["key"], tile_side)) == rows(
        left_df.join(right_df, "key"), "step", "key", "value"
    )


def test_tiled_join_distributes_small_group_with_high_fan_out(spark):
    single_key_df = spark.range(400, numPartitions=1).selectExpr(
        "bigint(id < 0) AS key", "id"
    )
    assert (
        largest_task_share(
            tiled_join(
                single_key_df, single_key_df.toDF("key", "other"), ["key"], tile_side=25
            )
        )
        < 0.25
    )
