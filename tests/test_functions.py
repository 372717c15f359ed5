"""Tests for column expressions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from racelake.functions.racing import era
from racelake.functions.statistics import correlation, welch_t
from racelake.functions.times import clock_time_to_ms, lap_time_to_ms, race_time_to_ms
from racelake.session import overriding
from tests.support import make_df

# The malformed times are synthetic test data.
LAP_TIME_TO_MS = {
    "1:32.456": 92456,
    "0:59.999": 59999,
    "12:03.004": 723004,
    "1:75.000": 135000,
    "35791:23.647": 2**31 - 1,
}
INVALID_LAP_TIMES = [
    "59.999",
    "1:32.45",
    "1:02:03.456",
    "35791:23.648",
    "9" * 30 + ":00.000",
    "1:30.000\n",
    "",
    None,
]


def evaluate(spark, data_type, function, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lap_time_parsing_is_strict_and_never_raises(spark, ansi):
    expected = (
        LAP_TIME_TO_MS
        | {"0" * 30 + "1:00.000": 60000}
        | dict.fromkeys(INVALID_LAP_TIMES)
    )
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "string", lap_time_to_ms, expected) == expected


def test_race_time_is_null_for_gaps_and_lap_times(spark):
    expected = {
        "1:34:50.616": 5690616,
        "+5.478": None,
        "34:50.616": None,
        "597:00:00.000": None,
    }
    assert evaluate(spark, "string", race_time_to_ms, expected) == expected


def test_clock_time_is_null_for_invalid_time_of_day(spark):
    expected = {
        "00:00:00": 0,
        "23:59:59": 86399000,
        "24:00:00": None,
        "12:60:00": None,
        "9:00:00": None,
    }
    assert evaluate(spark, "string", clock_time_to_ms, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**31 - 1), min_size=50, max_size=200))
def test_formatted_durations_round_trip(spark, durations):
    lap_times = {
        f"{ms // 60000}:{ms // 1000 % 60:02}.{ms % 1000:03}": ms for ms in durations
    }
    race_times = {
        f"{ms // 3600000}:{ms // 60000 % 60:02}:{ms // 1000 % 60:02}.{ms % 1000:03}": ms
        for ms in durations
    }
    assert evaluate(spark, "string", lap_time_to_ms, lap_times) == lap_times
    assert evaluate(spark, "string", race_time_to_ms, race_times) == race_times


def test_era_bounds_are_inclusive(spark):
    era_bounds = {
        "pre-turbo": (1950, 1976),
        "turbo": (1977, 1988),
        "V10": (1989, 2005),
        "V8": (2006, 2013),
    }
    expected = {
        season: name for name, bounds in era_bounds.items() for season in bounds
    } | {2014: "hybrid", None: None}
    assert evaluate(spark, "int", era, expected) == expected


def test_correlation_with_constant_is_null(spark):
    df = make_df(
        spark, "x int, y int, same double", [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1)]
    )
    assert df.agg(correlation("x", "y"), correlation("x", "same")).first() == (
        pytest.approx(-1),
        None,
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([4, 6], [1, 1, 1], pytest.approx(4)),
        ([0.1] * 3, [0.3] * 7, None),
        ([5], [1, 2], None),
    ],
)
def test_welch_t(spark, first, second, expected):
    df = make_df(
        spark,
        "a double, b double",
        [(value, None) for value in first] + [(None, value) for value in second],
    )
    assert df.repartition(3).agg(welch_t(col("a"), col("b"))).first()[0] == expected
