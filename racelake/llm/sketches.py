"""Mergeable quantile sketches as DataFrames, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch counts non-negative values in logarithmic buckets, so quantile estimates have a relative error of at most
``RELATIVE_ACCURACY``. Sketches merge by summing their counts. Unlike with sampling sketches, the result does not
depend on row or merge order, so task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ACCURACY = 0.01
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_RATIO = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` per key and ``bucket``. Null values are ignored, and the null bucket represents zero."""
    bucket = when(
        col(value_col) >= MIN_INDEXABLE_VALUE,
        ceil(log(value_col) / math.log(_BUCKET_RATIO)),
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, for example to roll up finer groups or combine separate batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def downsample_sketches(
    sketches: DataFrame, keys: Sequence[str], num_values: int
) -> DataFrame:
    """Downsample each sketch to ``num_values`` evenly spaced quantiles, to merge into another with that weight."""
    end_rank, start_rank = (
        F.round(num_values * col(fraction_col))
        for fraction_col in ("reached", "before")
    )
    downsampled_df = _with_cumulative_fractions(sketches, keys).select(
        *keys, "bucket", (end_rank - start_rank).cast("long").alias("count")
    )
    return downsampled_df.where(col("count") > 0)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the total ``count`` and an estimate of each named quantile per key."""
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_RATIO), "bucket") / (1 + _BUCKET_RATIO), lit(0.0)
    )
    estimates = [
        F.min(when(col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        _with_cumulative_fractions(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )


def _with_cumulative_fractions(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each bucket's exclusive (``before``) and inclusive (``reached``) cumulative fraction of values.

    Window partitions stay small, since values up to a billion fit in 2,000 buckets.
    """
    window = Window.partitionBy(*keys).orderBy("bucket")
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("count").over(window)
    return sketches.withColumns(
        {
            "before": (running_total - col("count")) / total,
            "reached": running_total / total,
        }
    )
