"""Order-dependent window calculations that avoid sorting all rows of a key in one task.

A standard window shuffles all rows of a key to one task. Here each key's rows are split into consecutive *blocks*.
Each block is processed independently, and only a few boundary rows per block are shuffled by key to propagate
state to later blocks. Results match those of the standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    last,
    lead,
    least,
    lit,
    nullif,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from racelake.sources.parquet import materialize


@dataclass(frozen=True)
class Ordering:
    """Rows partitioned by ``keys`` and sorted by ``blocks``, then ``within``, all ascending.

    ``blocks`` is the coarse-grained prefix of the sort key, such as a race's position in the calendar.
    """

    keys: Sequence[str]
    blocks: Sequence[Column | str]
    within: Sequence[Column | str]

    def inside_block(self) -> WindowSpec:
        """Return an ordered window over the rows of one block."""
        return Window.partitionBy(*self.keys, *self.blocks).orderBy(*self.within)

    def across_blocks(self, is_boundary: Column) -> WindowSpec:
        """Return an ordered window over each key's boundary rows. All other rows stay partitioned by block."""
        block_hash = when(~is_boundary, xxhash64(*self.blocks))
        return Window.partitionBy(*self.keys, block_hash).orderBy(
            *self.blocks, *self.within
        )


def build_range_ordering(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, Ordering]:
    """Range-partition rows into blocks of roughly equal size, for a sort order with no natural blocks.

    Range bounds are sampled, so the rows are materialized with their ``_range`` to keep it stable downstream.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned_df), Ordering(keys, ["_range"], order_by)


def with_lookback_measures(
    df: DataFrame,
    ordering: Ordering,
    lookback: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window measures that read the current row and at most ``lookback`` preceding rows.

    Only a block's first ``lookback`` rows depend on earlier blocks, and later blocks depend only on its last
    ``lookback`` rows, so only these boundary rows are combined across blocks.
    """
    block_window = ordering.inside_block()
    at_start = row_number().over(block_window) <= lookback
    at_end = lead(lit(True), lookback).over(block_window).isNull()
    local_df = df.withColumns(
        {**measures(block_window), "_at_start": at_start, "_at_end": at_end}
    )
    cross_block_cols = measures(
        ordering.across_blocks(col("_at_start") | col("_at_end"))
    )
    merged_cols = {
        name: when(col("_at_start"), value).otherwise(col(name))
        for name, value in cross_block_cols.items()
    }
    return local_df.withColumns(merged_cols).drop("_at_start", "_at_end")


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative measure over a key's rows, decomposed so that it can be computed block by block.

    ``local`` computes the measure within a block. ``summary`` takes that column's name and returns the block's partial
    aggregate. ``fold`` aggregates the preceding blocks' summaries, and ``merge`` combines that with the local value.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[str], Column]
    fold: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, Column], Column]


def running_rank() -> RunningMeasure:
    """Return a bigint rank measure: 1 plus the number of rows that sort strictly before the current row."""
    return RunningMeasure(
        rank().over, lambda _: count("*"), _over_preceding_rows(F.sum), _null_safe_add
    )


def sum_before(column: str) -> RunningMeasure:
    """Return a measure for the column's sum over the preceding rows, or 0 for the first row."""
    return RunningMeasure(
        lambda window: F.sum(column).over(_preceding_rows_frame(window)),
        lambda _: F.sum(column),
        _over_preceding_rows(F.sum),
        _null_safe_add,
    )


def last_before(column: str) -> RunningMeasure:
    """Return a measure for the column's last non-null value in the preceding rows."""
    last_value = _last_non_null(column)
    return RunningMeasure(
        lambda window: last_value.over(_preceding_rows_frame(window)),
        lambda _: last_value,
        _over_preceding_rows(_last_non_null),
        coalesce,
    )


def last_n_before(column: str, n: int) -> RunningMeasure:
    """Return a measure for the column's last ``n`` non-null values in the preceding rows, as an array, latest first."""

    def collect_last_n(name: str, window: WindowSpec) -> Column:
        lags = (
            expr(f"lag({name}, {offset}) IGNORE NULLS").over(window)
            for offset in range(1, n + 1)
        )
        return array_compact(array(*lags))

    return RunningMeasure(
        lambda window: collect_last_n(column, window),
        lambda local: last(
            nullif(array_compact(array_prepend(local, col(column))), array())
        ),
        lambda summary_col, window: F.slice(
            flatten(collect_last_n(summary_col, window)), 1, n
        ),
        lambda local, carried: F.slice(concat(local, carried), 1, n),
    )


def running_min(column: str) -> RunningMeasure:
    """Return a measure for the column's minimum up to and including the current row."""
    return RunningMeasure(
        F.min(column).over, lambda _: F.min(column), _over_preceding_rows(F.min), least
    )


def with_running_measures(
    df: DataFrame, ordering: Ordering, **measures: RunningMeasure
) -> DataFrame:
    """Add running measures under the given column names.

    Each block's summary is stored on its first row. These rows are shuffled by key to aggregate the preceding
    blocks, and the result is merged back into each block. The input is scanned once, with no joins.
    """
    block_window = ordering.inside_block()
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = col("_first")
    local_cols = {"_first": row_number().over(block_window) == 1}
    summary_cols = {}
    carried_cols = {}
    merged_cols = {}
    for name, measure in measures.items():
        carried = f"_carried_{name}"
        local_cols[name] = measure.local(block_window)
        summary_cols[carried] = when(
            is_first, measure.summary(name).over(full_block_window)
        )
        carried_cols[carried] = when(
            is_first, measure.fold(carried, ordering.across_blocks(is_first))
        )
        merged_cols[name] = measure.merge(name, F.max(carried).over(full_block_window))
    for step in (local_cols, summary_cols, carried_cols, merged_cols):
        df = df.withColumns(step)
    return df.drop("_first", *carried_cols)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, row_number_col: str
) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(row_number_col, row_number().over(Window.orderBy(*order_by)))
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _over_preceding_rows(
    aggregate: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    return lambda column, window: aggregate(column).over(_preceding_rows_frame(window))


def _last_non_null(column: str) -> Column:
    return last(column, ignorenulls=True)


def _null_safe_add(local: str, carried: Column) -> Column:
    return coalesce(local, lit(0)) + coalesce(carried, lit(0))
