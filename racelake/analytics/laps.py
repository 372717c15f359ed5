"""Lap time analytics: fastest laps, race pace and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    lag,
    lit,
    median,
    percentile_approx,
    row_number,
    timestamp_millis,
    unix_date,
)

from racelake.functions.nulls import all_not_null
from racelake.functions.racing import era
from racelake.functions.times import DAY_MS, HOUR_MS, clock_time_to_ms
from racelake.lakehouse.layer import Layer
from racelake.lakehouse.silver import with_required_race_columns, with_race_columns
from racelake.operators.ordered import Ordering, running_rank, with_running_measures
from racelake.sources.csv_lines import parse_lines
from racelake.sources.schemas import DRIVER_ENTRY_KEY

DEFAULT_START_MS = 14 * HOUR_MS
QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9}

_PACE_BLOCK_MS = 10


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Return each driver's fastest timed lap per race, breaking ties by lowest lap number, then ``lap_time`` string.

    Spark pushes down the rank filter, so each task shuffles only one row per driver and race.
    """
    rank_window = Window.partitionBy(*DRIVER_ENTRY_KEY).orderBy(
        "lap_time_ms", "lap", asc_nulls_last("lap_time")
    )
    return (
        laps.withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            *DRIVER_ENTRY_KEY,
            col("lap").alias("fastest_lap_number"),
            col("lap_time_ms").alias("fastest_lap_ms"),
            col("lap_time").alias("fastest_lap_time"),
        )
    )


def build_lap_views(laps: DataFrame) -> Layer:
    """Return the cleaned laps and fastest laps, keyed by SQL view name."""
    return {"lap_times_view": laps, "fastest_lap_df": fastest_laps(laps)}


def parse_lap_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lap upload lines and drop incomplete records. Lap times come only from the measured ``lap_ms``."""
    laps = parse_lines(lines, "lap_upload.csv").where(
        all_not_null(*DRIVER_ENTRY_KEY, "lap", "lap_ms")
    )
    return laps.withColumn("lap_time_ms", col("lap_ms"))


def pace_ranks(laps: DataFrame) -> DataFrame:
    """Compute each driver's ``pace_rank`` within a race from the exact median of the measured lap times.

    The median is merged from per-task counts of distinct times, so duplicate laps add no aggregation state.
    """
    pace = (
        laps.where(all_not_null("lap_ms"))
        .groupBy(*DRIVER_ENTRY_KEY)
        .agg(median("lap_ms").alias("pace_ms"))
    )
    pace_ordering = Ordering(
        ["race_id"], [floor(col("pace_ms") / _PACE_BLOCK_MS)], ["pace_ms"]
    )
    return with_running_measures(pace, pace_ordering, pace_rank=running_rank())


def fastest_lap_trends(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return each circuit's best race lap per season, the change from its previous timed season and the era mean."""
    entries = with_required_race_columns(results, races, "circuit_id", "season")
    best_laps = entries.groupBy("circuit_id", "season").agg(
        F.min("fastest_lap_ms").alias("best_lap_ms")
    )
    # Both windows have one row per season in each partition.
    previous_best_ms = lag("best_lap_ms").over(
        Window.partitionBy("circuit_id").orderBy("season")
    )
    return (
        best_laps.where(all_not_null("best_lap_ms"))
        .select("circuit_id", "season", era("season").alias("era"), "best_lap_ms")
        .withColumn("change_ms", col("best_lap_ms") - previous_best_ms)
        .withColumn(
            "era_avg_ms",
            avg("best_lap_ms").over(Window.partitionBy("circuit_id", "era")),
        )
    )


def lap_time_quantiles(
    laps: DataFrame, races: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p10, p50 and p90 lap times per circuit and season, with relative rank error at most ``1 / accuracy``."""
    summary = (
        with_required_race_columns(laps, races, "circuit_id", "season")
        .groupBy("circuit_id", "season")
        .agg(
            count("*").alias("lap_count"),
            F.min("lap_time_ms").alias("best_lap_ms"),
            percentile_approx("lap_time_ms", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    return summary.withColumns(
        {name: get("quantiles", i) for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def lap_events(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Derive each lap's ``event_time`` as the scheduled UTC start plus the driver's cumulative lap time.

    ``schedule`` is the bronze races table. A missing or invalid start time defaults to 14:00.
    Laps are first deduplicated to their minimum time, so each window partition has one row per lap of one car.
    """
    start_of_day = unix_date("race_date").cast("long") * DAY_MS
    start_ms = start_of_day + coalesce(
        clock_time_to_ms("start_time"), lit(DEFAULT_START_MS)
    )
    cumulative_window = (
        Window.partitionBy(*DRIVER_ENTRY_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_elapsed = (
        laps.groupBy(*DRIVER_ENTRY_KEY, "lap")
        .agg(F.min("lap_time_ms").alias("lap_time_ms"))
        .withColumn("elapsed_ms", F.sum("lap_time_ms").over(cumulative_window))
    )
    return (
        with_race_columns(
            with_elapsed, schedule.withColumn("start_ms", start_ms), "start_ms"
        )
        .withColumn("event_time", timestamp_millis(col("start_ms") + col("elapsed_ms")))
        .drop("start_ms")
    )
