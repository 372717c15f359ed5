"""Lap-to-lap position changes, tracked in Spark's keyed state with one entry per hash bucket of cars."""

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    pmod,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from racelake.functions.nulls import all_not_null
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.streaming.change_log import ChangeLog
from racelake.streaming.job import StreamingJob, checkpointed_writer
from racelake.streaming.lateness import ALLOWED_LATENESS, with_event_time

IDLE_STATE_TIMEOUT = timedelta(hours=6)
NUM_CAR_BUCKETS = 256

# Event time must be after 1970 for Spark and before 2262 for pandas, so timestamps are clamped to these dates and shifted.
_AHEAD = timedelta(days=36_500)
_FIRST_DAY = "1871-01-01"
_LAST_DAY = "2161-01-01"
_MILLISECOND = timedelta(milliseconds=1)
_LAP_KEY = (*DRIVER_ENTRY_KEY, "lap")
_OUTPUT_COLUMNS = (*_LAP_KEY, "micros", "place", "previous_micros", "previous_place")
_REPORT, _PREVIOUS = "report", "previous_report"


def position_changes_job(
    events: DataFrame,
    folder: str,
    allowance: timedelta = ALLOWED_LATENESS,
    idle: timedelta = IDLE_STATE_TIMEOUT,
    car_groups: int = NUM_CAR_BUCKETS,
) -> StreamingJob:
    """Track each car's earliest reported position per lap and the ``places_gained`` since the previous lap.

    Each micro-batch emits the laps whose report, or whose previous lap's report, is new or earlier than the stored one.
    A car's state is evicted once the watermark is ``idle`` past its last lap. No result is lost if the car reappears:
    each lap is also recorded in the row for the next lap, and the stored result keeps the earliest of all reports.

    One Python UDF call costs as much as processing thousands of laps, so cars are hashed into ``car_groups`` buckets
    with one call each. Use several buckets per core, and keep their number fixed for the lifetime of a checkpoint.
    """
    valid_df = events.where(all_not_null(*_LAP_KEY, "lap_position", "lap_timestamp"))
    clamped_timestamp = expr(
        f"least(greatest(lap_timestamp, timestamp '{_FIRST_DAY}'), timestamp '{_LAST_DAY}')"
    )
    valid_df = valid_df.withColumns(
        {"micros": unix_micros("lap_timestamp"), "lap_timestamp": clamped_timestamp}
    )
    # Spark drops rows exactly on the watermark, which has millisecond precision, so allow one extra millisecond.
    watermarked_df = with_event_time(valid_df, _AHEAD, allowance + _MILLISECOND)
    reports = watermarked_df.select(
        *_LAP_KEY,
        "micros",
        "lap_position",
        "event_time",
        unix_millis("event_time").alias("event_ms"),
    )
    grouped = reports.withColumn(
        "car_group", pmod(xxhash64(*DRIVER_ENTRY_KEY), lit(car_groups))
    ).groupBy("car_group")
    updates_df = grouped.applyInPandasWithState(
        _make_position_tracker(idle // _MILLISECOND, allowance // _MILLISECOND + 1),
        ", ".join(f"{column} long" for column in _OUTPUT_COLUMNS),
        "reports binary",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    ).selectExpr(
        *_LAP_KEY,
        f"if(place IS NULL, NULL, array(micros, place)) AS {_REPORT}",
        f"if(previous_place IS NULL, NULL, array(previous_micros, previous_place)) AS {_PREVIOUS}",
    )
    output_df = _with_position_reports(updates_df)
    change_log = ChangeLog(folder, output_df, _LAP_KEY, merge=F.min)

    def read_result() -> DataFrame:
        laps = _with_position_reports(
            change_log.result().where(all_not_null(_REPORT))
        ).drop(_REPORT, _PREVIOUS)
        return laps.withColumn("lap", col("lap").cast("int"))

    return StreamingJob(
        checkpointed_writer(output_df, folder)
        .outputMode("update")
        .foreachBatch(change_log.write),
        read_result,
    )


def _with_position_reports(laps: DataFrame) -> DataFrame:
    """Add position columns from ``[time, position]`` reports, which sort by earliest time and then best position."""
    position, previous_position = (
        get(column, 1).cast("int") for column in (_REPORT, _PREVIOUS)
    )
    return laps.withColumns(
        {
            "lap_position": position,
            "previous_position": previous_position,
            "places_gained": previous_position - position,
        }
    )


def _make_position_tracker(idle_ms: int, allowance_ms: int) -> Callable:
    columns = [*_LAP_KEY, "micros", "lap_position", "event_ms"]

    # A nested function is pickled by value, so executors do not need this package installed.
    def update_positions(
        _: tuple, events: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        stored_reports = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(len(columns), -1)
        reports = np.hstack(
            [stored_reports, *(pdf[columns].to_numpy("<i8").T for pdf in events)]
        )
        # The sort is stable, so a stored report stays ahead of its duplicates.
        sort_idx = np.lexsort(reports[-2::-1])
        race, driver, lap, *_, last_seen_ms = reports = reports[:, sort_idx]
        is_car_start = np.append(
            True, (race[1:] != race[:-1]) | (driver[1:] != driver[:-1])
        )
        last_seen_ms[:] = np.maximum.reduceat(
            last_seen_ms, np.flatnonzero(is_car_start)
        )[np.cumsum(is_car_start) - 1]
        is_first_report = is_car_start | (lap != np.roll(lap, 1))
        race, driver, lap, micros, position, last_seen_ms = reports = reports[
            :, is_first_report
        ]

        # This micro-batch advances the watermark at least this far, so cars that expire by then can be evicted now.
        watermark = max(
            state.getCurrentWatermarkMs(), int(last_seen_ms.max()) - allowance_ms
        )
        state.update((reports[:, last_seen_ms + idle_ms >= watermark].tobytes(),))
        state.setTimeoutTimestamp(max(watermark, int(last_seen_ms.max())) + idle_ms)

        has_changed = sort_idx[is_first_report] >= stored_reports.shape[1]
        has_previous = ~is_car_start[is_first_report] & (lap == np.roll(lap, 1) + 1)
        updated_idx = np.flatnonzero(
            has_changed | has_previous & np.roll(has_changed, 1)
        )
        placeholder_idx = np.flatnonzero(has_changed & ~np.roll(has_previous, -1))
        if len(output_idx := np.append(updated_idx, placeholder_idx)):
            is_next_lap = np.arange(len(output_idx)) >= len(updated_idx)
            previous_idx = np.append(updated_idx - 1, placeholder_idx)
            report = np.where(
                is_next_lap, None, [micros[output_idx], position[output_idx]]
            )
            previous_report = np.where(
                is_next_lap | has_previous[output_idx],
                [micros[previous_idx], position[previous_idx]],
                None,
            )
            rows = np.vstack(
                [
                    race[output_idx],
                    driver[output_idx],
                    lap[output_idx] + is_next_lap,
                    report,
                    previous_report,
                ]
            )
            yield pd.DataFrame(rows.T, columns=_OUTPUT_COLUMNS, dtype=object)

    return update_positions
