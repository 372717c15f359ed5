"""Streaming jobs for stint laps and for alerts on stints that have entered the pit window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from racelake.analytics.stints import STINT_KEY, collect_stop_laps, with_stint
from racelake.functions.nulls import all_not_null
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.change_log import ChangeLog, Scope
from racelake.streaming.job import StreamingJob, build_append_job, checkpointed_writer

PIT_WINDOW_LAPS = 12


def stints_job(events: DataFrame, pit_stops: DataFrame, folder: str) -> StreamingJob:
    """Append every lap event with its pit flag and its lap number within the stint."""
    laps = with_stint(events, collect_stop_laps(pit_stops))
    return build_append_job(
        laps.select(*DRIVER_ENTRY_KEY, "lap", "pit_flag", "stint_lap"), folder
    )


def pit_window_job(
    events: DataFrame, pit_stops: DataFrame, folder: str, laps: int = PIT_WINDOW_LAPS
) -> StreamingJob:
    """Maintain one alert per stint that has reached ``laps`` laps, with its first and latest lap in the pit window.

    A micro-batch emits an alert only if it is new or its laps have changed. A streaming aggregation would re-emit it
    for every duplicate lap and would disable adaptive query execution, which splits skewed car keys in the join.
    """
    stop_laps = collect_stop_laps(pit_stops)
    car_laps = events.where(all_not_null(*DRIVER_ENTRY_KEY)).select(
        *DRIVER_ENTRY_KEY, "lap"
    )

    def build_alerts(laps_df: DataFrame, stops_df: DataFrame) -> DataFrame:
        laps_in_window = with_stint(laps_df, stops_df).where(col("stint_lap") >= laps)
        return laps_in_window.selectExpr(
            *STINT_KEY, "lap AS alert_lap", "lap AS latest_lap"
        )

    change_log = ChangeLog(folder, build_alerts(car_laps, stop_laps), STINT_KEY)
    agg_exprs = (
        F.min("alert_lap").alias("alert_lap"),
        F.max("latest_lap").alias("latest_lap"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        race_scope = Scope.of_races(batch_df)
        batch_alerts = build_alerts(batch_df, race_scope.pick(stop_laps))
        change_log.revise(
            batch_id,
            race_scope,
            lambda stored_df: batch_alerts.unionByName(stored_df)
            .groupBy(*STINT_KEY)
            .agg(*agg_exprs),
        )

    return StreamingJob(
        checkpointed_writer(car_laps, folder).foreachBatch(process_batch),
        change_log.current,
    )
