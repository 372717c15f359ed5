"""Running totals per car and race, and lap statistics per time window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, unix_micros, window

from racelake.functions.nulls import all_not_null
from racelake.lakehouse.silver import with_lap_time_ms
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.job import StreamingJob, build_update_job
from racelake.streaming.lateness import (
    ALLOWED_LATENESS,
    to_spark_interval,
    shift_timestamp,
    with_event_time,
)

APPROX_LAP_DURATION = timedelta(seconds=90)


def upload_totals_job(uploads: DataFrame, folder: str) -> StreamingJob:
    """Aggregate raw lap uploads per race and driver: row count, timed row count, highest lap and best lap time."""
    totals = (
        with_lap_time_ms(uploads.where(all_not_null(*DRIVER_ENTRY_KEY)))
        .groupBy(*DRIVER_ENTRY_KEY)
        .agg(
            count("*").alias("lap_rows"),
            count("lap_time_ms").alias("timed_rows"),
            F.max("lap").alias("last_lap"),
            F.min("lap_time_ms").alias("best_lap_ms"),
        )
    )
    return build_update_job(totals, DRIVER_ENTRY_KEY, folder)


def race_totals_job(events: DataFrame, folder: str) -> StreamingJob:
    """Aggregate the event count, highest lap and total measured lap time per race. Late events are never dropped."""
    totals = events.groupBy("race_id").agg(
        count("*").alias("event_count"),
        F.max("lap").alias("last_lap"),
        F.sum(coalesce("lap_ms", lit(0))).alias("total_lap_ms"),
    )
    return build_update_job(totals, ["race_id"], folder)


def aggregate_lap_windows(
    events: DataFrame,
    length: timedelta = APPROX_LAP_DURATION,
    allowance: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute each car's lap count, best lap time and latest reported position in tumbling event-time windows.

    Once the watermark passes the end of a window, its state is evicted and late rows for it are dropped.
    Internally, event time is shifted forward by a whole number of windows.
    """
    time_shift = ((date(1970, 1, 1) - date.min) // length + 1) * length
    # Pack the window offset and position (low 32 bits) into one number. A struct would force a sort-based aggregation.
    window_micros = length // timedelta(microseconds=1)
    offset_micros = pmod(unix_micros("lap_timestamp"), lit(window_micros))
    unsigned_position = col("lap_position").cast("long") + 2**31
    packed_report = (
        offset_micros.cast("long" if window_micros <= 2**31 else "decimal(19)") * 2**32
        + unsigned_position
    )
    return (
        with_event_time(
            events.where(all_not_null("lap_timestamp")), time_shift, allowance
        )
        .groupBy(window("event_time", to_spark_interval(length)), *DRIVER_ENTRY_KEY)
        .agg(
            count("*").alias("lap_rows"),
            F.min("lap_ms").alias("best_lap_ms"),
            (F.max(packed_report) % 2**32 - 2**31).cast("int").alias("latest_position"),
        )
        .select(
            *(
                shift_timestamp(f"window.{edge}", -time_shift).alias(f"window_{edge}")
                for edge in ("start", "end")
            ),
            "*",
        )
        .drop("window")
    )


def lap_windows_job(
    events: DataFrame, folder: str, length: timedelta = APPROX_LAP_DURATION
) -> StreamingJob:
    """Run ``aggregate_lap_windows`` in update mode, so the last windows are emitted without waiting for the watermark."""
    return build_update_job(
        aggregate_lap_windows(events, length),
        ["window_start", *DRIVER_ENTRY_KEY],
        folder,
    )
