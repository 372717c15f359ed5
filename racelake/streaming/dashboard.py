"""Race engineer dashboard showing each car's position, gap to the leader, stint lap and pit flag."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from racelake.analytics.stints import collect_stop_laps, with_stint
from racelake.concurrency import run_concurrently
from racelake.operators.joins import skew_join
from racelake.operators.ordered import Ordering, running_rank, with_running_measures
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.change_log import BATCH_ID_COLUMN, ChangeLog, Scope
from racelake.streaming.feed import Deliveries
from racelake.streaming.job import StreamingJob, checkpointed_writer
from racelake.streaming.lateness import ALLOWED_LATENESS, LateEventFilter
from racelake.streaming.leaderboard import (
    CROSSING_COLUMNS,
    RACE_LAP_KEY,
    crossing_time_bucket,
    select_crossings,
    gap_to_leader,
)


@dataclass(frozen=True)
class Dashboard(StreamingJob):
    """The live dashboard job. ``updates`` returns every emitted row with the latest ``delivery`` read at that point."""

    updates: Callable[[], DataFrame]


def lap_leaders(crossings: DataFrame) -> DataFrame:
    """Return the earliest ``lap_timestamp`` for each race and lap."""
    return crossings.groupBy(*RACE_LAP_KEY).agg(
        F.min("lap_timestamp").alias("lap_timestamp")
    )


def race_board(crossings: DataFrame, leaders: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per car for its highest lap, ranked by laps completed and then by earliest crossing time."""
    latest_laps = (
        crossings.groupBy(*DRIVER_ENTRY_KEY)
        .agg(expr("min(struct(-lap AS minus_lap, lap_timestamp, lap)) AS furthest"))
        .selectExpr(*DRIVER_ENTRY_KEY, "furthest.*")
    )
    race_order = Ordering(
        ["race_id"],
        ["minus_lap", crossing_time_bucket()],
        ["lap_timestamp", "driver_id"],
    )
    ranked_df = with_running_measures(
        latest_laps, race_order, race_position=running_rank()
    )
    with_leader_df = skew_join(
        ranked_df,
        leaders.withColumnRenamed("lap_timestamp", "led_at"),
        RACE_LAP_KEY,
        "left",
    )
    return with_stint(with_leader_df, stops).select(
        *DRIVER_ENTRY_KEY,
        "lap",
        "lap_timestamp",
        col("race_position").cast("int"),
        gap_to_leader(),
        "stint_lap",
        "pit_flag",
    )


def build_dashboard_job(
    feed: DataFrame | Deliveries,
    pit_stops: DataFrame,
    folder: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> Dashboard:
    """Build a job that incrementally updates ``race_board`` from on-time laps and emits each batch's changed rows.

    ``feed`` is a stream of lap events, or a ``Deliveries`` to process one delivery per micro-batch.
    State consists of one row per car and the leader's time per lap; raw laps are not retained. Run
    ``audit_job`` on the same events to retain them, including late ones.
    """
    is_delivery_source = isinstance(feed, Deliveries)
    events = feed.leads() if is_delivery_source else select_crossings(feed)
    crossings = select_crossings(events)
    stops = collect_stop_laps(pit_stops)
    late_filter = LateEventFilter(f"{folder}/clock", allowed_lateness)
    leaders_log = ChangeLog(
        f"{folder}/leaders", lap_leaders(crossings), RACE_LAP_KEY, merge=F.min
    )
    board_log = ChangeLog(
        folder,
        race_board(crossings, leaders_log.current(before=0), stops),
        DRIVER_ENTRY_KEY,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, (
            select_crossings(feed.whole(batch)) if is_delivery_source else batch
        )
        on_time_df, race_scope = run_concurrently(
            spark,
            lambda: late_filter.admit(batch, batch_id),
            lambda: Scope.of_races(batch),
        )

        def recompute_board(previous_board: DataFrame) -> DataFrame:
            leader_candidates = on_time_df.drop("driver_id").unionByName(
                leaders_log.current(batch_id, race_scope)
            )
            combined_crossings = on_time_df.unionByName(
                previous_board.select(*CROSSING_COLUMNS)
            )
            return race_board(
                combined_crossings,
                lap_leaders(leader_candidates),
                race_scope.pick(stops),
            )

        run_concurrently(
            spark,
            lambda: leaders_log.write(lap_leaders(on_time_df), batch_id),
            lambda: board_log.revise(batch_id, race_scope, recompute_board),
        )

    def read_updates() -> DataFrame:
        # The change log also records crossing time corrections that leave the displayed values unchanged; skip those.
        displayed_values = struct("lap", "race_position", "gap_to_leader_ms")
        is_unchanged = displayed_values.eqNullSafe(
            lag(displayed_values).over(
                Window.partitionBy(*DRIVER_ENTRY_KEY).orderBy(BATCH_ID_COLUMN)
            )
        )
        updates_df = (
            board_log.changes.read()
            .withColumn("unchanged", is_unchanged)
            .where("NOT unchanged")
        )
        return skew_join(
            updates_df, late_filter.deliveries(events.sparkSession), BATCH_ID_COLUMN
        ).drop(BATCH_ID_COLUMN, "lap_timestamp", "unchanged")

    writer = checkpointed_writer(events, folder).foreachBatch(process_batch)
    return Dashboard(
        writer, lambda: board_log.current().drop("lap_timestamp"), read_updates
    )
