"""Estimate driver and team effects on race points with ridge regression.

Points are modelled as the global mean plus a driver effect plus a team effect. Driver effects have a closed form given
the team effects, which leaves a reduced system over teams that is solved by conjugate gradient. All vectors are
DataFrames, so each iteration collects only a few scalar aggregates, regardless of the number of drivers and teams.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from racelake.functions.racing import points_scored
from racelake.lakehouse.silver import with_required_race_columns
from racelake.operators.joins import shuffle_join, union_all
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import scratch_folder

RIDGE_PENALTY = 10.0
TOLERANCE = 0.005


def driver_team_effects(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    penalty: float = RIDGE_PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``member_type``, ``member_id``, ``entries``, ``avg_points`` and ``effect`` per driver and team that raced.

    Only results with a known driver, team and season are used. The effects, in points per entry, minimise the sum of
    squared residuals plus an L2 term weighted by ``penalty``. Each is within ``tolerance`` of the exact solution.
    If any points are non-finite, there is no solution and every effect is NaN.
    """
    if min(penalty, tolerance) <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")
    sum_exprs = [F.sum(name).alias(name) for name in ("entries", "points")]
    entries = with_required_race_columns(results, races, "season").withColumns(
        {"entries": lit(1), "points": points_scored()}
    )
    driver_teams = entries.groupBy("driver_id", "constructor_id").agg(*sum_exprs)
    for join_key, dimension in (
        ("driver_id", drivers),
        ("constructor_id", constructors),
    ):
        driver_teams = shuffle_join(driver_teams, dimension, join_key, "left_semi")
    driver_teams = materialize(driver_teams)
    global_mean = (
        driver_teams.agg(try_divide(F.sum("points"), F.sum("entries"))).first()[0]
        or 0.0
    )
    centered_points = col("points") - global_mean * col("entries")

    # Driver effect = ``alone`` - sum(``share`` * team effect), where ``alone`` assumes all team effects are zero.
    weight = F.sum("entries") + penalty
    driver_stats = driver_teams.groupBy("driver_id").agg(
        weight.alias("weight"), (F.sum(centered_points) / weight).alias("alone")
    )
    driver_teams = materialize(
        shuffle_join(driver_teams, driver_stats, "driver_id").withColumn(
            "share", expr("entries / weight")
        )
    )
    team_system = driver_teams.groupBy("constructor_id").agg(
        F.sum(centered_points - col("entries") * col("alone")).alias("residual"),
        (F.sum(col("entries") * (1 - col("share"))) + penalty).alias("diagonal"),
    )
    with_team_effects = shuffle_join(
        driver_teams,
        _solve_team_effects(team_system, driver_teams, penalty, tolerance),
        "constructor_id",
    )
    effect_exprs = {
        "driver": expr("min(alone) - sum(share * effect)"),
        "constructor": F.min("effect"),
    }
    return union_all(
        with_team_effects.groupBy(
            lit(member_type).alias("member_type"),
            col(f"{member_type}_id").alias("member_id"),
        )
        .agg(*sum_exprs, effect.alias("effect"))
        .selectExpr(
            "member_type",
            "member_id",
            "entries",
            "points / entries AS avg_points",
            "effect",
        )
        for member_type, effect in effect_exprs.items()
    )


def _solve_team_effects(
    team_system: DataFrame, driver_teams: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for team effects by Jacobi-preconditioned conjugate gradient, computing each iteration's sums in one pass.

    The system is diagonally dominant by a margin of ``penalty``, so the error in any effect is at most the largest
    absolute residual divided by the penalty, and no iteration limit is needed.
    """
    state = team_system.withColumns(
        {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
    )
    with scratch_folder(team_system.sparkSession, "effects") as temp_folder:
        for iteration in count():
            state = publish(
                _with_matvec_product(state, driver_teams, penalty),
                f"{temp_folder}/step-{iteration}",
            )
            stats = state.selectExpr(
                "coalesce(max(abs(residual)), 0) AS worst",
                "sum(direction * response) AS curvature",
                "sum(residual * residual / diagonal) AS energy",
                "sum(response * response / diagonal) AS response_energy",
                "sum(residual * response / diagonal) AS overlap",
            ).first()
            if not math.isfinite(stats.worst):
                return team_system.select(
                    "constructor_id", lit(math.nan).alias("effect")
                )
            if stats.worst <= penalty * tolerance:
                return materialize(state.select("constructor_id", "effect"))
            step_size = stats.energy / stats.curvature
            next_energy = (
                stats.energy
                - 2 * step_size * stats.overlap
                + step_size**2 * stats.response_energy
            )
            residual = col("residual") - step_size * col("response")
            state = state.withColumns(
                {
                    "effect": col("effect") + step_size * col("direction"),
                    "residual": residual,
                    "direction": residual / col("diagonal")
                    + next_energy / stats.energy * col("direction"),
                }
            ).drop("response")


def _with_matvec_product(
    state: DataFrame, driver_teams: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the reduced system matrix (driver effects eliminated) and ``direction``."""
    with_direction = shuffle_join(
        driver_teams, state.select("constructor_id", "direction"), "constructor_id"
    )
    driver_adjustments = with_direction.groupBy("driver_id").agg(
        expr("sum(share * direction) AS yielded")
    )
    per_team = shuffle_join(driver_teams, driver_adjustments, "driver_id").groupBy(
        "constructor_id"
    )
    per_team = per_team.agg(
        expr("sum(entries) AS entries"), expr("sum(entries * yielded) AS yielded")
    )
    matvec_product = (col("entries") + penalty) * col("direction") - col("yielded")
    return state.join(per_team.hint("merge"), "constructor_id").select(
        *state.columns, matvec_product.alias("response")
    )
