"""Replay an archive's laps through a streaming job and return its result after the last micro-batch."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from racelake.lakehouse.build import silver_tables
from racelake.sources.archive import read_archived
from racelake.sources.storage import create_work_folder
from racelake.streaming.audit import audit_job, audit_summary
from racelake.streaming.dashboard import build_dashboard_job
from racelake.streaming.feed import DELIVERY_COLUMN, read_lap_uploads, read_pit_stops
from racelake.streaming.job import StreamingJob
from racelake.streaming.lateness import late_laps_job
from racelake.streaming.latest_laps import latest_laps_job
from racelake.streaming.leaderboard import leaderboard_job
from racelake.streaming.pit_rejoin import pit_rejoin_job
from racelake.streaming.positions import position_changes_job
from racelake.streaming.replay import (
    Replay,
    replay_as_received,
    replay_in_time_order,
    replay_pit_stops,
    replay_upload,
)
from racelake.streaming.stints import pit_window_job, stints_job
from racelake.streaming.totals import lap_windows_job, upload_totals_job


def live_race_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's final dashboard state. Laps over ten seconds late are written only to the audit log."""
    work_dir = create_work_folder(spark, "dashboard")
    (pit_stops,) = silver_tables(spark, data_dir, "pit_stops")
    with replay_as_received(read_archived(spark, data_dir, "lap_times")) as replay:
        events = replay.lap_events()
        dashboard_job = build_dashboard_job(events, pit_stops, f"{work_dir}/board")
        replay.play(dashboard_job, audit_job(events, f"{work_dir}/audit"))
    return dashboard_job.result()


def stream_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dashboard update emitted while processing a backlog of all slices, one per trigger."""
    (pit_stops,) = silver_tables(spark, data_dir, "pit_stops")
    with replay_as_received(read_archived(spark, data_dir, "lap_times")) as replay:
        dashboard_job = build_dashboard_job(
            replay.deliveries(), pit_stops, create_work_folder(spark, "backlog")
        )
        replay.play_as_backlog(dashboard_job)
    return dashboard_job.updates().selectExpr(
        f"{DELIVERY_COLUMN} AS slice_no", f"* EXCEPT ({DELIVERY_COLUMN})"
    )


def stream_lap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per driver and race from raw lap CSV files, one file per trigger."""
    with replay_upload(
        read_archived(spark, data_dir, "csv_lines"), "lap_upload.csv"
    ) as replay:
        totals_job = upload_totals_job(
            read_lap_uploads(spark, replay.inbox), create_work_folder(spark, "uploads")
        )
        replay.play(totals_job)
    return totals_job.result()


def stream_late_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's watermark and its accepted and late lap counts, allowing ten seconds of lateness."""
    return _run_replay(
        spark, data_dir, replay_as_received, late_laps_job
    ).withColumnRenamed(DELIVERY_COLUMN, "slice_no")


def stream_lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's lap count, best lap and latest position per 90-second tumbling window."""
    return _run_replay(spark, data_dir, replay_in_time_order, lap_windows_job)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's position and gap to the leader on every lap."""
    return _run_replay(spark, data_dir, replay_in_time_order, leaderboard_job)


def stream_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions each driver gained or lost between consecutive laps."""
    return _run_replay(spark, data_dir, replay_in_time_order, position_changes_job)


def stream_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lap with its pit flag and its number within the stint."""
    (pit_stops,) = silver_tables(spark, data_dir, "pit_stops")
    return _run_replay(
        spark, data_dir, replay_as_received, partial(stints_job, pit_stops=pit_stops)
    )


def stream_pit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for every stint that reaches the pit window."""
    (pit_stops,) = silver_tables(spark, data_dir, "pit_stops")
    return _run_replay(
        spark,
        data_dir,
        replay_as_received,
        partial(pit_window_job, pit_stops=pit_stops),
    )


def stream_pit_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lap and pit stop streams to get the rejoin position and positions lost for each stop."""
    with (
        replay_as_received(read_archived(spark, data_dir, "lap_times")) as lap_replay,
        replay_pit_stops(read_archived(spark, data_dir, "pit_stops")) as pit_replay,
    ):
        job = pit_rejoin_job(
            lap_replay.lap_events(),
            read_pit_stops(spark, pit_replay.inbox),
            create_work_folder(spark, "rejoins"),
        )
        lap_replay.play(job, beside=[pit_replay])
    return job.result()


def stream_board_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest lap per driver and race, and return the stored table."""
    return _run_replay(spark, data_dir, replay_as_received, latest_laps_job)


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the audit table per slice and race."""
    return audit_summary(_run_replay(spark, data_dir, replay_as_received, audit_job))


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    replay_of: Callable[[DataFrame], AbstractContextManager[Replay]],
    job_of: Callable[..., StreamingJob],
) -> DataFrame:
    with replay_of(read_archived(spark, data_dir, "lap_times")) as replay:
        job = job_of(replay.lap_events(), folder=create_work_folder(spark, "stream"))
        replay.play(job)
    return job.result()
