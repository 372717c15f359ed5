"""Many-to-many joins, for the few outputs that need every pair of rows within a group.

A join key with k rows on each side produces k * k rows even if its input is small in bytes, so adaptive query
execution does not detect the skew. Here each large group is split into a grid of bounded-size tiles, and
the tiles are distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, pmod, xxhash64

from racelake.operators.joins import skew_join
from racelake.session import SHUFFLE_PARTITIONS_KEY

TILE_SIZE = 512


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Inner-join two DataFrames, limiting each tile to roughly ``tile_side`` squared output rows.

    Rows are counted per key first, so both inputs should be materialized. Tiling is skipped if every key fits one tile.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _left").unionByName(
        right.selectExpr(*keys, "false AS _left")
    )
    grid_rows, grid_columns = (
        count_if(side) / tile_side for side in (col("_left"), ~col("_left"))
    )
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(grid_rows.alias("_rows"), grid_columns.alias("_columns"))
        .where("_rows * _columns > 1")
    )
    if not grid_sizes.count():
        return skew_join(left, right, keys)
    tile_keys = [*keys, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt each row along one axis of its key's grid, and replicate it along the other."""
        salt = pmod(xxhash64(*df.columns), expr(f"coalesce(ceil({salt_col}s), 1)"))
        replica_index = expr(
            f"explode(sequence(0, coalesce(ceil({replica_col}s), 1) - 1)) AS {replica_col}"
        )
        # An explicit partition count stops Spark from coalescing small partitions that are about to grow.
        salted_df = (
            skew_join(df, grid_sizes, keys, "left")
            .withColumn(salt_col, salt)
            .repartition(num_partitions, *keys, salt_col)
        )
        return salted_df.select(*df.columns, salt_col, replica_index).repartition(
            num_partitions, *tile_keys
        )

    joined_df = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), tile_keys
    )
    return joined_df.selectExpr(*dict.fromkeys(left.columns + right.columns))
