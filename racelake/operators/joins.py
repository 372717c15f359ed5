"""Skew-tolerant equi-joins and union helpers.

No broadcast hints are used. The race, driver and constructor tables all grow with the data, so Spark
chooses between a broadcast and a shuffle based on the size of each side.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from racelake.functions.nulls import all_not_null
from racelake.sources.parquet import materialize

MATCHES_PER_PIECE = 8


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, keys, how)``, tolerating key skew on the left. Supports inner, left, semi and anti joins.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and the
    next operator does not reuse the partitioning. A join adjacent to an aggregation or another join on the same key
    meets neither condition, so its hot key ends up in one task. Joining on a derived copy of the join key
    forces dedicated shuffles, which AQE can always split. The left column order is preserved.
    """
    quoted_keys = [f"`{key}`" for key in ([keys] if isinstance(keys, str) else keys)]
    key_aliases = [f"_key_{i}" for i in range(len(quoted_keys))]
    key_exprs = [
        f"greatest({name}, {name}) AS {alias}"
        for name, alias in zip(quoted_keys, key_aliases)
    ]
    non_key_cols = f"* EXCEPT ({', '.join(quoted_keys)})"
    return (
        left.selectExpr(*key_exprs, "*")
        .join(right.selectExpr(*key_exprs, non_key_cols), key_aliases, how)
        .drop(*key_aliases)
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge ``skew_join``. Use in loops, where a broadcast would go through the driver on every iteration."""
    return skew_join(left, right.hint("merge"), keys, how)


class FanOutJoin:
    """A many-to-many left join against several right sides that share one join key.

    The right sides are aggregated into one row per key, so the left table is joined and shuffled only once.

    AQE sizes tasks by input bytes and never splits the right side of a left join. Hot keys are therefore salted into
    buckets, and each left row is replicated to every combination of the sides' buckets. Each input row then has only
    a few matches, so input size reflects the actual work and the buckets are distributed across all tasks.
    An optional ``row_id`` column on a right side distinguishes otherwise identical rows and is dropped from the result.
    """

    def __init__(
        self, keys: Sequence[str], *sides: DataFrame, unique: Sequence[DataFrame] = ()
    ):
        """Count rows per key in ``sides`` to find hot keys. Additional sides that are ``unique`` on the key are not counted."""
        self._keys = list(keys)
        self._repeatable = range(len(sides))
        self._sides = [side.where(all_not_null(*keys)) for side in (*sides, *unique)]
        tagged_keys = union_all(
            self._sides[i].select(*keys, lit(i).alias("side")) for i in self._repeatable
        )
        counts = [count_if(col("side") == i) for i in self._repeatable]
        fan_out = math.prod(greatest(count, lit(1.0)) for count in counts)
        # Match counts multiply across sides, so each of the n sides gets the nth root of the limit.
        bucket_size = MATCHES_PER_PIECE ** (1 / len(sides))
        bucket_counts = (
            when(count > bucket_size, ceil(count / bucket_size)).alias(f"_pieces_{i}")
            for i, count in enumerate(counts)
        )
        key_stats = tagged_keys.groupBy(*keys).agg(
            fan_out.alias("matches"), *bucket_counts
        )
        hot_keys = key_stats.where(col("matches") > MATCHES_PER_PIECE).drop("matches")
        # Materialise the table so that Spark knows its size and, if it is small, broadcasts it to avoid a shuffle.
        self._repeated = None if hot_keys.isEmpty() else materialize(hot_keys)

    def left_join(self, left: DataFrame) -> DataFrame:
        """Join each left row to every combination of its matches. Columns from unmatched sides are null."""
        salted_sides = self._repeatable if self._repeated is not None else ()
        join_keys = [*self._keys, *(f"_piece_{i}" for i in salted_sides)]
        array_cols = [f"_rows_{i}" for i in range(len(self._sides))]
        side_dfs = (
            self._in_cells(side, i).select(
                *join_keys,
                struct(side.drop(*self._keys, "row_id").columns).alias(array_cols[i]),
            )
            for i, side in enumerate(self._sides)
        )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), side_dfs
        )
        aggregated = unioned.groupBy(*join_keys).agg(
            *(collect_list(name).alias(name) for name in array_cols)
        )
        # A broadcast join would keep all salted copies of a left row in the same task.
        joined = skew_join(
            self._in_cells(left),
            aggregated.hint("merge") if salted_sides else aggregated,
            join_keys,
            "left",
        )
        for i in salted_sides:
            joined = joined.where(
                f"_pieces_{i} IS NULL OR array_size({array_cols[i]}) > 0"
            )
        joined = joined.selectExpr(*(f"`{name}`" for name in left.columns), *array_cols)
        for name in array_cols:
            joined = joined.selectExpr(f"* EXCEPT ({name})", f"inline_outer({name})")
        return joined

    def _in_cells(self, rows: DataFrame, side_index: int | None = None) -> DataFrame:
        """Assign each row to one salt bucket of its own side and replicate it across all buckets of the other sides."""
        if self._repeated is None:
            return rows
        row_hash = xxhash64(*rows.columns)
        rows = skew_join(rows, self._repeated, self._keys, "left")
        for i in self._repeatable:
            num_buckets = coalesce(f"_pieces_{i}", lit(1))
            salt = (
                pmod(row_hash, num_buckets)
                if i == side_index
                else explode(sequence(lit(0), num_buckets - 1))
            )
            rows = rows.withColumn(f"_piece_{i}", salt)
        return rows


def semi_join(rows: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``parent``, which may contain duplicate keys."""
    return skew_join(rows, parent.select(*keys).distinct(), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
