"""Test analytics reports on handcrafted race data and check the error bounds of approximate aggregations."""

from bisect import bisect_left, bisect_right

import pytest

from racelake.analytics import championships, circuits, laps, pit_strategy, winners
from racelake.plans import analytics
from racelake.plans.shared_sql import RESULTS_WITH_RACES, TIMED_LAPS
from racelake.session import overriding
from tests.support import (
    LARGE_DATA_CONF,
    make_bronze_layer,
    make_df,
    largest_task_share,
    make_records,
    rows,
    run_sql,
    get_sample_archive_path,
    make_silver_layer,
)


@pytest.fixture(params=["messy", "sf0.1"])
def archive(request, messy):
    return messy if request.param == "messy" else get_sample_archive_path(request.param)


def test_top_winners_groups_by_name_and_breaks_ties(spark):
    silver = make_silver_layer(
        spark,
        drivers=make_records(
            "driver_id forename surname",
            (1, "A", "B"),
            (2, "A", "B"),
            (3, None, "C"),
            (4, None, None),
        ),
        races=make_records("race_id season", (1, 2000), (2, 2001)),
        results=make_records(
            "race_id driver_id position_order",
            (1, 1, 1),
            (2, 2, 1),
            (1, 3, 1),
            (404, 4, 1),
            (1, 404, 1),
        ),
    )
    top_winners = winners.top_winners(
        winners.race_winners(silver["results"], silver["races"], silver["drivers"])
    )
    assert top_winners.collect() == [
        ("A B", 2, 2000, 2001, 1),
        ("C", 1, 2000, 2000, 2),
        ("", 1, None, None, 3),
    ]


def test_fastest_laps_break_ties_by_earliest_lap(spark):
    lap_rows = [
        (3, 90000, "1:30.000"),
        (2, 90000, None),
        (2, None, "1:30.000"),
        (1, 91000, "1:00.000"),
        (4, None, ""),
    ]
    silver = make_silver_layer(
        spark, lap_times=make_records("lap lap_ms lap_time", *lap_rows)
    )
    fastest = laps.fastest_laps(silver["lap_times"].repartition(4))
    assert rows(
        fastest, "fastest_lap_number", "fastest_lap_ms", "fastest_lap_time"
    ) == [(2, 90000, "1:30.000")]


def test_fastest_laps_match_across_window_aggregate_and_sql(spark, messy):
    fastest = rows(analytics.fastest_laps(spark, messy).drop("fastest_lap_time"))
    aggregate_sql = """SELECT race_id, driver_id, min_by(lap, (lap_time_ms, lap)), min(lap_time_ms)
                    FROM lap_times_view GROUP BY ALL"""
    assert rows(spark.sql(aggregate_sql)) == fastest
    assert (
        rows(spark.sql("SELECT * EXCEPT (fastest_lap_time) FROM fastest_lap_df"))
        == fastest
    )


def test_missing_season_ends_dominance_streak(spark):
    silver = make_silver_layer(
        spark,
        races=make_records("race_id season", (1, 2000), (2, 2001), (3, 2003)),
        results=make_records(
            "race_id constructor_id points",
            (1, 1, 9),
            (2, 1, 9),
            (3, 1, 0.3),
            (3, 2, 0.1),
            (3, 2, 0.2),
        ),
    )
    streaks = championships.constructor_dominance(silver["results"], silver["races"])
    assert rows(streaks) == [
        (1, 2000, 2001, 2, 2),
        (1, 2003, 2003, 1, None),
        (2, 2003, 2003, 1, None),
    ]


@pytest.mark.parametrize(
    ("leader_stops", "expected"),
    [
        ([5], [(3, 5, 1, 1)]),
        ([4, 5], [(3, 4, 1, 0)]),
        ([3, 5], []),
        ([7], []),
        ([2, 6], [(3, 6, 1, 1)]),
    ],
)
def test_undercut_is_evaluated_one_lap_after_rivals_next_stop(
    spark, leader_stops, expected
):
    # Driver 2 pits on lap 3 and is ahead of driver 1 from lap 6 on.
    positions = [
        (1, driver, lap, driver if lap < 6 else 3 - driver)
        for driver in (1, 2)
        for lap in range(1, 10)
    ]
    lap_times = make_bronze_layer(
        spark, lap_times=make_records("race_id driver_id lap lap_position", *positions)
    )["lap_times"]
    stops = make_records(
        "race_id driver_id lap", (1, 2, 3), *((1, 1, lap) for lap in leader_stops)
    )
    attempts = pit_strategy.detect_undercuts(
        lap_times, make_silver_layer(spark, pit_stops=stops)["pit_stops"]
    )
    assert rows(attempts, "early_lap", "late_lap", "attempts", "successes") == expected


def test_skewed_undercut_detection_is_distributed_across_tasks(spark):
    # Simulate a faulty feed: all even-numbered cars lead and all odd-numbered cars are second until they swap on lap 3.
    cars = spark.range(20_000, numPartitions=8).selectExpr(
        "1L AS race_id", "id AS driver_id", "id % 2 AS odd"
    )
    lap_times = cars.selectExpr(
        "*", "stack(2, 1, int(1 + odd), 4, int(2 - odd)) AS (lap, lap_position)"
    )
    with overriding(spark, LARGE_DATA_CONF):
        attempts = pit_strategy.detect_undercuts(
            lap_times, cars.selectExpr("race_id", "driver_id", "int(3 - odd) AS lap")
        )
        assert largest_task_share(attempts) < 0.5
    assert rows(attempts.groupBy("attempts", "successes").count()) == [
        (10_000, 10_000, 10_000)
    ]


def test_home_advantage_maps_nationalities_to_countries(spark):
    silver = make_silver_layer(
        spark,
        circuits=make_records("circuit_id country", (1, "Italy"), (2, "Belgium")),
        races=make_records("race_id circuit_id", (1, 1), (2, 2)),
        drivers=make_records("driver_id nationality", (1, "Italian"), (2, " BELGIUM")),
        results=make_records(
            "race_id driver_id points", (1, 1, 9), (2, 1, None), (1, 2, 4), (2, 2, 6)
        ),
    )
    country_lookup = make_df(
        spark, "nationality string, country string", [("Italian", "Italy")]
    )
    advantage = circuits.home_advantage(
        *(silver[name] for name in ("results", "races", "drivers", "circuits")),
        country_lookup,
    )
    assert rows(advantage, "driver_id", "points_difference", "t_statistic") == [
        (1, 9, None),
        (2, 2, None),
    ]


def test_lap_time_quantile_rank_error_is_within_one_percent(spark, archive):
    lap_times_sql = f"""SELECT circuit_id, season, list(lap_time_ms ORDER BY lap_time_ms) AS times
                 FROM {TIMED_LAPS} JOIN races USING (race_id) WHERE circuit_id + season IS NOT NULL GROUP BY ALL"""
    exact = {
        (group["circuit_id"], group["season"]): group["times"]
        for group in run_sql(lap_times_sql, archive).to_pylist()
    }
    actual = analytics.lap_time_quantiles(spark, archive).collect()
    assert len(actual) == len(exact) > 0
    for row in actual:
        times = exact[row.circuit_id, row.season]
        assert (row.lap_count, row.best_lap_ms) == (len(times), times[0])
        for name, probability in laps.QUANTILES.items():
            min_rank = bisect_left(times, row[name]) + 1
            max_rank = bisect_right(times, row[name])
            tolerance = 0.01 * len(times) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(times)
                <= max_rank + tolerance
            )


def test_approx_participants_are_within_ten_percent_of_exact_count(spark, archive):
    counts_sql = f"""SELECT circuit_id, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
                        count(DISTINCT constructor_id) AS constructors
                 FROM {RESULTS_WITH_RACES} WHERE circuit_id IS NOT NULL GROUP BY ALL"""
    exact = {
        circuit["circuit_id"]: circuit
        for circuit in run_sql(counts_sql, archive).to_pylist()
    }
    actual = analytics.approx_circuit_participants(spark, archive).collect()
    assert {row.circuit_id: row.entries for row in actual} == {
        circuit_id: counts["entries"] for circuit_id, counts in exact.items()
    }
    for row in actual:
        for column in ("drivers", "constructors"):
            assert row[f"approx_{column}"] == pytest.approx(
                exact[row.circuit_id][column], rel=0.1, abs=2
            )


def test_participant_counts_ignore_null_ids(spark):
    silver = make_silver_layer(
        spark, races=[{"race_id": 1, "circuit_id": 1}], results=[{"race_id": 1}]
    )
    assert rows(
        circuits.approx_circuit_participants(silver["results"], silver["races"])
    ) == [(1, 1, 0, 0)]
