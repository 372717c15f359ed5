"""The race leaderboard for every lap.

The leaderboard is a pure function of lap events and retains its input columns. The streaming job applies the same
ranking to each micro-batch together with the stored rows that it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, rank, unix_millis

from racelake.concurrency import run_concurrently
from racelake.functions.nulls import all_not_null
from racelake.operators.joins import semi_join
from racelake.operators.ordered import (
    Ordering,
    running_min,
    running_rank,
    with_running_measures,
)
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.change_log import ChangeLog, Scope
from racelake.streaming.feed import DELIVERY_COLUMN
from racelake.streaming.job import StreamingJob, checkpointed_writer
from racelake.streaming.lateness import ALLOWED_LATENESS, LateEventFilter

RACE_LAP_KEY = ("race_id", "lap")
CROSSING_COLUMNS = ("race_id", "lap", "driver_id", "lap_timestamp")
MOST_CROSSINGS_SORTED_TOGETHER = 100_000

_CROSSING_BUCKET_MS = 50
_STORED_COLUMN_ALIASES = {
    column: f"stored_{column}"
    for column in ("lap_timestamp", "race_position", "gap_to_leader_ms")
}


def select_crossings(events: DataFrame) -> DataFrame:
    """Drop events with a null race, driver or lap, and select only the columns that a micro-batch reads repeatedly."""
    return events.where(all_not_null(*DRIVER_ENTRY_KEY, "lap")).select(
        *CROSSING_COLUMNS, DELIVERY_COLUMN
    )


def crossing_time_bucket() -> Column:
    """Bucket crossing times into short intervals, so that a lap with very many cars can be ranked in blocks."""
    return floor(unix_millis("lap_timestamp") / _CROSSING_BUCKET_MS)


def gap_to_leader() -> Column:
    """Return the whole milliseconds from ``led_at``, when the leader finished the lap, to the car's ``lap_timestamp``."""
    return expr(
        "(unix_micros(lap_timestamp) - unix_micros(led_at)) div 1000 AS gap_to_leader_ms"
    )


def build_leaderboard(events: DataFrame) -> DataFrame:
    """Compute each car's ``race_position`` and gap to the leader per lap, based on its earliest line crossing."""
    return _rank_by_time_bucket(events.select(*CROSSING_COLUMNS))


def leaderboard_job(
    events: DataFrame, folder: str, allowance: timedelta = ALLOWED_LATENESS
) -> StreamingJob:
    """Update the leaderboard incrementally. Each micro-batch emits new crossings and the same-lap rows they change."""
    crossings = select_crossings(events)
    late_event_filter = LateEventFilter(f"{folder}/clock", allowance)
    change_log = ChangeLog(
        folder, build_leaderboard(crossings), [*DRIVER_ENTRY_KEY, "lap"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, race_scope = run_concurrently(
            batch_df.sparkSession,
            lambda: late_event_filter.admit(batch_df, batch_id),
            lambda: Scope.of_races(batch_df),
        )
        lap_scope = Scope(
            race_scope.ranges,
            lambda stored_df: semi_join(
                race_scope.pick(stored_df), accepted_df, RACE_LAP_KEY
            ),
        )
        change_log.write(
            _get_changed_rows(accepted_df, change_log.current(batch_id, lap_scope)),
            batch_id,
        )

    writer = checkpointed_writer(crossings, folder).foreachBatch(process_batch)
    return StreamingJob(writer, lambda: change_log.result().drop("lap_timestamp"))


def _get_changed_rows(accepted_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new or changed leaderboard rows. Stored values are kept in extra columns to avoid a join."""
    stored_crossings = stored_df.select(
        *CROSSING_COLUMNS,
        *(col(column).alias(alias) for column, alias in _STORED_COLUMN_ALIASES.items()),
    )
    events = accepted_df.unionByName(stored_crossings, allowMissingColumns=True)
    skewed_laps = (
        events.groupBy(*RACE_LAP_KEY)
        .count()
        .where(col("count") > MOST_CROSSINGS_SORTED_TOGETHER)
    )
    is_skewed = col("race_id").isin(
        [race_id for (race_id,) in skewed_laps.select("race_id").distinct().collect()]
    )
    ranked_df = _rank_by_lap(events.where(~is_skewed)).unionByName(
        _rank_by_time_bucket(events.where(is_skewed))
    )
    has_changed = " OR ".join(
        f"{column} IS DISTINCT FROM {alias}"
        for column, alias in _STORED_COLUMN_ALIASES.items()
    )
    return ranked_df.where(has_changed).drop(*_STORED_COLUMN_ALIASES.values())


def _rank_by_lap(events: DataFrame) -> DataFrame:
    """Rank crossings with one shuffle. Each lap must be small enough to sort in a single task."""
    lap_window = Window.partitionBy(*RACE_LAP_KEY).orderBy("lap_timestamp", "driver_id")
    measures = {
        "race_position": rank().over(lap_window),
        "led_at": F.min("lap_timestamp").over(lap_window),
    }
    return _with_gap_to_leader(
        _get_first_crossings(events.repartition(*RACE_LAP_KEY)).withColumns(measures)
    )


def _rank_by_time_bucket(events: DataFrame) -> DataFrame:
    """Rank crossings with four shuffles. Scales to any number of cars per lap."""
    crossing_order = Ordering(
        RACE_LAP_KEY, [crossing_time_bucket()], ["lap_timestamp", "driver_id"]
    )
    measures = {"race_position": running_rank(), "led_at": running_min("lap_timestamp")}
    return _with_gap_to_leader(
        with_running_measures(_get_first_crossings(events), crossing_order, **measures)
    )


def _get_first_crossings(events: DataFrame) -> DataFrame:
    agg_exprs = (
        F.min(column).alias(column)
        for column in events.drop(*RACE_LAP_KEY, "driver_id").columns
    )
    return (
        events.where(all_not_null("lap_timestamp"))
        .groupBy(*RACE_LAP_KEY, "driver_id")
        .agg(*agg_exprs)
    )


def _with_gap_to_leader(ranked_df: DataFrame) -> DataFrame:
    positions = ranked_df.withColumn("race_position", col("race_position").cast("int"))
    return positions.select("*", gap_to_leader()).drop("led_at")
