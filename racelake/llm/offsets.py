"""Compute global running totals in sort order, with one shuffle and no single-partition window."""

import sys
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from racelake.llm.tables import collection_literal, get_shuffle_partitions

RANGES_PER_TASK = 2

# Quantiles are doubles. At or above this magnitude, several integers map to the same double.
_MAX_EXACT_DOUBLE = 2.0**53


def with_range_buckets(
    df: DataFrame, key: str, salt: Column | None = None
) -> DataFrame:
    """Add a ``range`` column that buckets rows into contiguous ranges of a numeric key with similar row counts.

    Null keys sort first. Bounds are computed eagerly, so task retries assign rows to the same buckets. Equal keys share
    a bucket unless a ``salt`` in [0, 1) is given. In that case, a skewed key that is null or below 2**53 in magnitude
    is spread across as many buckets as its rows need, in salt order.
    """
    num_buckets = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    value = coalesce(col(key).cast("double"), lit(-sys.float_info.max))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = sorted(
        df.select(value.alias("value")).approxQuantile(
            "value", probabilities, 0.1 / num_buckets
        )
    )
    last_bucket = _bisect_bounds(bounds, lambda bound: bound <= value)
    if salt is None:
        return df.withColumn("range", last_bucket)
    is_exact = col(key).isNull() | (F.abs(value) < _MAX_EXACT_DOUBLE)
    bucket_span = greatest(
        when(
            is_exact, last_bucket - _bisect_bounds(bounds, lambda bound: bound < value)
        ),
        lit(1),
    )
    return df.withColumn(
        "range", last_bucket + 1 - ceil((1 - salt) * bucket_span).cast("int")
    )


def repartition_by_range_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Assign range buckets to partitions round-robin. Hashing would leave some tasks idle and triple others' load."""
    return bucketed_df.repartitionById(
        get_shuffle_partitions(bucketed_df.sparkSession), "range"
    )


def with_offsets(
    df: DataFrame,
    key: str,
    tiebreakers: Sequence[str],
    weight: Column,
    salt: Column | None = None,
) -> DataFrame:
    """Add ``before``, the total weight of preceding rows ordered by numeric ``key`` (nulls first) and ``tiebreakers``.

    Each ``range`` bucket is summed independently, and only one total per bucket is collected to the driver. The input
    is scanned three times (twice for key and weight only), so it should be materialized. When ``salt`` spreads a key
    across buckets, as in ``with_range_buckets``, ``tiebreakers`` order its rows only within each bucket.
    """
    bucketed_df = with_range_buckets(df, key, salt)
    totals = dict(bucketed_df.groupBy("range").agg(F.sum(weight)).collect())
    bucket_offsets = list(
        accumulate(
            (totals.get(bucket, 0) for bucket in range(max(totals, default=0))),
            initial=0,
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_offset = collection_literal(bucket_offsets, "array<long>")[col("range")]
    return repartition_by_range_bucket(bucketed_df).withColumn(
        "before", base_offset + F.sum(weight).over(running_window) - weight
    )


def salt_from_text(text_col: str) -> Column:
    """Return a salt in [0, 1) proportional to the CRC-32 of a text column. Null is treated as an empty string."""
    return coalesce(crc32(col(text_col).cast("binary")), lit(0)) / 2**32


def salt_from_row_position() -> Column:
    """Return a salt from the Parquet row index, which separates duplicate rows and is stable across reads."""
    return shiftrightunsigned(xxhash64("_metadata.row_index"), 32) / 2**32


def _bisect_bounds(
    bounds: Sequence[float], predicate: Callable[[Column], Column]
) -> Column:
    """Count the sorted bounds that satisfy ``predicate`` using binary search. Matching bounds must form a prefix."""
    bounds_array = collection_literal(bounds, "array<double>")
    steps = collection_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))],
        "array<int>",
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            predicate(get(bounds_array, acc + step - 1)), acc + step
        ).otherwise(acc),
    )
