"""Each car's rejoin position after a pit stop, computed from the pit stop and lap streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_subtract

from racelake.functions.nulls import all_not_null
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.job import StreamingJob, build_update_job

PIT_STOP_KEY = (*DRIVER_ENTRY_KEY, "lap")


def compute_pit_rejoins(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return each stop's minimum ``stop_ms``, the car's best reported positions on adjacent laps, and ``places_lost``.

    Each lap is exploded into two rows, keyed to a possible stop on the next and on the previous lap. Both streams then
    go through one aggregation. A stream-stream outer join would need a watermark and would delay a stop until it had
    passed. Here a stop is emitted immediately and updated as its laps arrive, at the cost of one on-disk state row per lap.
    """
    adjacent_laps_expr = """inline(array(
        struct(try_add(lap, 1) AS lap, lap_position AS place_before, int(NULL) AS place_after),
        struct(try_subtract(lap, 1) AS lap, int(NULL) AS place_before, lap_position AS place_after)))"""
    positions = laps.where(all_not_null("lap_position")).selectExpr(
        *DRIVER_ENTRY_KEY, adjacent_laps_expr
    )
    combined_df = pit_stops.select(
        *PIT_STOP_KEY, "stop_ms", lit(True).alias("stopped")
    ).unionByName(positions, allowMissingColumns=True)
    agg_exprs = (
        F.min(column).alias(column)
        for column in ("stop_ms", "place_before", "place_after", "stopped")
    )
    rejoins = (
        combined_df.where(all_not_null(*PIT_STOP_KEY))
        .groupBy(*PIT_STOP_KEY)
        .agg(*agg_exprs)
        .where("stopped")
        .drop("stopped")
    )
    return rejoins.withColumn(
        "places_lost", try_subtract("place_after", "place_before")
    )


def pit_rejoin_job(laps: DataFrame, pit_stops: DataFrame, folder: str) -> StreamingJob:
    """Run ``compute_pit_rejoins`` in update mode. Each micro-batch emits the stops with new data from either stream."""
    return build_update_job(compute_pit_rejoins(laps, pit_stops), PIT_STOP_KEY, folder)
