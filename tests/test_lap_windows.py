"""Tests for the latest position in windowed lap aggregations."""

from datetime import UTC, datetime, timedelta

import pytest

from racelake.sources.schemas import LAP_EVENT_SCHEMA
from racelake.streaming.totals import APPROX_LAP_DURATION, aggregate_lap_windows
from tests.support import make_df, get_physical_plan, make_records, rows


@pytest.mark.parametrize(
    "length", [APPROX_LAP_DURATION, timedelta(days=1)], ids=["a lap", "a day"]
)
def test_latest_position_is_computed_without_sort_aggregate(spark, length):
    end_time = datetime(1955, 5, 1, tzinfo=UTC)
    int_max = 2**31 - 1
    samples = [
        (1, 9, int_max),
        (1, 2, -int_max - 1),
        (1, 1, None),
        (2, 1, 3),
        (2, 1, int_max),
        (3, 1, None),
    ]
    laps = (
        (1, driver, end_time - timedelta(microseconds=offset), position)
        for driver, offset, position in samples
    )
    events_df = make_df(
        spark,
        LAP_EVENT_SCHEMA,
        make_records("race_id driver_id lap_timestamp lap_position", *laps),
    )
    windows_df = aggregate_lap_windows(events_df, length)
    assert "SortAggregate" not in get_physical_plan(windows_df)
    assert rows(windows_df, "driver_id", "latest_position") == [
        (1, -int_max - 1),
        (2, int_max),
        (3, None),
    ]
