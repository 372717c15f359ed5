"""Tests that range buckets preserve key order and that skewed keys are spread across many buckets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from racelake.llm.offsets import (
    RANGES_PER_TASK,
    salt_from_row_position,
    salt_from_text,
    with_offsets,
    with_range_buckets,
)
from racelake.llm.tables import store
from tests.support import make_df, get_physical_plan


@pytest.mark.parametrize("hot", [None, 0, 500, 999])
def test_hot_key_is_spread_across_buckets_with_exact_offsets(spark, hot):
    input_rows = [(key, 1 + key % 7) for key in range(1000)] + [(hot, 3)] * 500
    stored_df = store(make_df(spark, "key bigint, weight bigint", input_rows))
    offsets_df = with_offsets(
        stored_df, "key", ["weight"], col("weight"), salt_from_row_position()
    )
    actual = sorted(offsets_df.collect(), key=lambda row: row.before)
    assert Counter((row.key, row.weight) for row in actual) == Counter(input_rows)
    assert [row.key for row in actual] == sorted(
        (key for key, _ in input_rows), key=lambda key: -1 if key is None else key
    )
    assert [row.before for row in actual] == list(
        accumulate((row.weight for row in actual[:-1]), initial=0)
    )
    assert max(Counter(row.range for row in actual).values()) < len(input_rows) / 6


def test_single_shuffle_distributes_buckets_evenly_across_tasks(spark):
    offsets_df = with_offsets(store(spark.range(4000)), "id", [], lit(1))
    assert get_physical_plan(offsets_df).count("+- Exchange") == 1
    actual = offsets_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.before == row.id for row in actual)
    buckets_per_task = Counter(
        task for task, _ in {(row.task, row.range) for row in actual}
    )
    assert set(buckets_per_task.values()) == {RANGES_PER_TASK}


def test_unsalted_equal_keys_are_ordered_by_tiebreaker(spark):
    input_rows = [(0, tiebreaker) for tiebreaker in range(200)] + [(1, 0)]
    offsets_df = with_offsets(
        store(make_df(spark, "key bigint, tie bigint", input_rows[::-1])),
        "key",
        ["tie"],
        lit(1),
    )
    assert [
        (row.key, row.tie)
        for row in sorted(offsets_df.collect(), key=lambda row: row.before)
    ] == input_rows


def test_salted_key_is_bucketed_in_salt_order(spark):
    input_df = make_df(
        spark,
        "key bigint, text string",
        [(7, None), *((7, f"text {i}") for i in range(400))],
    )
    bucketed_df = with_range_buckets(input_df, "key", salt_from_text("text")).select(
        salt_from_text("text"), "range"
    )
    buckets = [bucket for _, bucket in sorted(bucketed_df.collect())]
    assert buckets == sorted(buckets) and len(set(buckets)) > 8


def test_preserves_order_of_keys_beyond_double_precision(spark):
    input_df = make_df(
        spark, "key bigint, text string", [(2**62 + i, f"text {i}") for i in range(300)]
    )
    buckets = [
        row.range
        for row in sorted(
            with_range_buckets(input_df, "key", salt_from_text("text")).collect()
        )
    ]
    assert buckets == sorted(buckets)
