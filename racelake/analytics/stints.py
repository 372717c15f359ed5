"""Stint analytics. A stint is the sequence of laps a car runs between two pit stops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from racelake.operators.joins import skew_join
from racelake.sources.parquet import materialize
from racelake.sources.schemas import DRIVER_ENTRY_KEY

STINT_KEY = (*DRIVER_ENTRY_KEY, "last_stop_lap")
CLEAN_LAP_PERCENT = 107


def collect_stop_laps(pit_stops: DataFrame) -> DataFrame:
    """Collect distinct ``stop_laps`` per driver and race, materialized to avoid recomputing them on every trigger."""
    return materialize(
        pit_stops.groupBy(*DRIVER_ENTRY_KEY).agg(collect_set("lap").alias("stop_laps"))
    )


def with_stint(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``pit_flag``, ``last_stop_lap`` and ``stint_lap`` to batch or streaming laps.

    ``stops`` is the output of ``collect_stop_laps``. A pit stop lap is the last lap of its stint: with a stop on
    lap 3, laps 1 to 5 are stint laps 1, 2, 3, 1, 2.
    """
    lap = col("lap")
    last_stop = coalesce(
        array_max(F.filter("stop_laps", lambda stop: stop < lap)), lit(0)
    )
    pit_flag = coalesce(array_contains("stop_laps", lap), lit(False))
    return (
        skew_join(laps, stops, DRIVER_ENTRY_KEY, "left")
        .withColumns({"pit_flag": pit_flag, "last_stop_lap": last_stop})
        .withColumn("stint_lap", lap - col("last_stop_lap"))
        .drop("stop_laps")
    )


def stint_pace(
    laps: DataFrame, pit_stops: DataFrame, clean_percent: int = CLEAN_LAP_PERCENT
) -> DataFrame:
    """Compute each stint's lap count, mean clean lap time and degradation per lap (least-squares slope).

    A lap is clean if it is not an in-lap, an out-lap or the race's first lap, and its time is at most ``clean_percent``
    percent of the stint's fastest such lap. Laps are deduplicated to their minimum time.
    """
    deduped_laps = laps.groupBy(*DRIVER_ENTRY_KEY, "lap").agg(
        F.min("lap_time_ms").cast("long").alias("ms")
    )
    candidate_ms = when((col("stint_lap") != 1) & ~col("pit_flag"), col("ms"))
    # Each window partition has one row per lap of one stint.
    is_clean = 100 * candidate_ms <= clean_percent * F.min(candidate_ms).over(
        Window.partitionBy(*STINT_KEY)
    )
    # Decimal sums are exact, so the rounded slope does not depend on row order.
    regression_columns = {
        axis: when(is_clean, col(name).cast("decimal(10,0)"))
        for axis, name in (("x", "lap"), ("y", "ms"))
    }
    slope = try_divide(
        *(
            expr(f"double(count(x) * sum(x * {axis}) - sum(x) * sum({axis}))")
            for axis in "yx"
        )
    )
    return (
        with_stint(deduped_laps, collect_stop_laps(pit_stops))
        .withColumns(regression_columns)
        .groupBy(*STINT_KEY)
        .agg(
            count("*").alias("lap_count"),
            F.max("lap").alias("last_lap"),
            count("y").alias("clean_laps"),
            avg(col("y").cast("double")).alias("mean_lap_ms"),
            F.round(slope, 6).alias("loss_per_lap_ms"),
        )
    )
