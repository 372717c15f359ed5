"""Tests for driver and team effects, checked against the closed-form ridge regression solution."""

import math

import numpy as np
import pytest

from racelake.analytics import effects as solver
from racelake.analytics.effects import RIDGE_PENALTY, TOLERANCE, driver_team_effects
from racelake.plans import analytics
from tests.support import (
    get_physical_plan,
    make_records,
    rows,
    run_sql,
    get_sample_archive_path,
    make_silver_layer,
)

USED_RESULTS_SQL = """
SELECT driver_id, constructor_id, coalesce(points, 0) AS points
FROM results JOIN races USING (race_id)
SEMI JOIN drivers USING (driver_id) SEMI JOIN constructors USING (constructor_id)
WHERE season IS NOT NULL
"""


def compute_effects(spark, results, **options):
    silver = make_silver_layer(
        spark,
        results=make_records(
            "race_id driver_id constructor_id points",
            *((1, *result) for result in results),
        ),
        races=make_records("race_id season", (1, 2000)),
        drivers=make_records("driver_id", (1,), (2,)),
        constructors=make_records("constructor_id", (1,), (2,)),
    )
    return driver_team_effects(
        *(silver[name] for name in ("results", "races", "drivers", "constructors")),
        **options,
    )


@pytest.mark.parametrize("tables", ["messy", "sf0.01"])
def test_effects_match_closed_form_solution_within_tolerance(spark, messy, tables):
    archive_path = messy if tables == "messy" else get_sample_archive_path(tables)
    results = run_sql(USED_RESULTS_SQL, archive_path).to_pydict()
    members = sorted(
        {
            (kind, member_id)
            for kind in ("driver", "constructor")
            for member_id in results[f"{kind}_id"]
        }
    )
    design = np.array(
        [np.equal(results[f"{kind}_id"], member_id) for kind, member_id in members],
        float,
    )
    points = np.array(results["points"])
    expected = np.linalg.solve(
        design @ design.T + RIDGE_PENALTY * np.eye(len(members)),
        design @ (points - points.mean()),
    )

    actual = rows(analytics.driver_team_effects(spark, archive_path))
    assert [row[:3] for row in actual] == [
        (*member, entries) for member, entries in zip(members, design.sum(axis=1))
    ]
    assert [row[3] for row in actual] == pytest.approx(
        design @ points / design.sum(axis=1)
    )
    assert [row[4] for row in actual] == pytest.approx(expected, abs=TOLERANCE)


def test_better_driver_in_worse_car_has_lower_mean_but_higher_effect(spark):
    results = (
        [(1, 1, 8.0)] * 30 + [(1, 2, 0.0)] * 3 + [(2, 1, 10.0)] * 3 + [(2, 2, 2.0)] * 30
    )
    effects_df = compute_effects(spark, results, penalty=0.001)
    assert [row[-1] for row in rows(effects_df)] == pytest.approx(
        [4, -4, -1, 1], abs=0.01
    )
    assert (
        effects_df.where("member_type = 'driver'").sort("avg_points").first().member_id
        == 2
    )


def test_handles_empty_results_and_non_finite_points(spark):
    assert rows(compute_effects(spark, [])) == []
    assert [
        math.isnan(row[-1])
        for row in rows(compute_effects(spark, [(1, 1, math.inf), (2, 2, 1.0)]))
    ] == [True] * 4


def test_solver_steps_do_not_broadcast(spark, monkeypatch):
    def publish_spy(df, path, original_publish=solver.publish):
        plans.append(get_physical_plan(df))
        return original_publish(df, path)

    plans = []
    monkeypatch.setattr(solver, "publish", publish_spy)
    compute_effects(spark, [(1, 1, 10.0), (1, 2, 4.0), (2, 2, 0.0)])
    assert plans and not any("Broadcast" in plan for plan in plans)
