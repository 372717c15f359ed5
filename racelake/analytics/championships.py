"""Season and era reports, including constructor dominance and the impact of reliability on titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    when,
)

from racelake.functions.nulls import all_not_null
from racelake.functions.racing import round_points, era, is_win, points_scored
from racelake.lakehouse.silver import with_required_race_columns
from racelake.operators.joins import skew_join

# Statuses attributed to the car rather than the driver or the track.
MECHANICAL_FAILURES = (
    "Engine",
    "Gearbox",
    "Suspension",
    "Electrical",
    "Brakes",
    "Clutch",
    "Hydraulics",
    "Cooling",
)


def get_season_leaders(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return ``season`` and ``constructor_id`` for the teams with the most race points per season, including ties."""
    totals = (
        with_required_race_columns(
            results.where(all_not_null("constructor_id")), races, "season"
        )
        .groupBy("season", "constructor_id")
        .agg(round_points(F.sum(points_scored())).alias("points"))
    )
    max_points = totals.groupBy("season").agg(F.max("points").alias("best"))
    return (
        skew_join(totals, max_points, "season")
        .where(col("points").eqNullSafe(col("best")))
        .drop("points", "best")
    )


def constructor_dominance(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return streaks of consecutive seasons as leading constructor, with the gap to the same team's next streak."""
    # Both windows have at most one row per season in each partition.
    # Gaps and islands: season minus row number is constant within a streak.
    team_window = Window.partitionBy("constructor_id")
    streak_id = col("season") - row_number().over(team_window.orderBy("season"))
    start = col("start_season")
    end = col("end_season")
    return (
        get_season_leaders(results, races)
        .withColumn("run", streak_id)
        .groupBy("constructor_id", "run")
        .agg(F.min("season").alias("start_season"), F.max("season").alias("end_season"))
        .withColumn("run_length", end - start + 1)
        .withColumn(
            "years_to_next_run", lead(start).over(team_window.orderBy(start)) - end
        )
        .drop("run")
    )


def reliability_title_impact(
    results: DataFrame,
    races: DataFrame,
    statuses: DataFrame,
    failure_statuses: Sequence[str] = MECHANICAL_FAILURES,
) -> DataFrame:
    """Estimate per season whether mechanical failures cost the runner-up more points than the title margin.

    Each failure is assumed to cost the runner-up's mean points per classified finish that season.
    """
    status_flags = statuses.select(
        "status_id", col("status_text").isin(list(failure_statuses)).alias("mechanical")
    )
    entries = skew_join(
        with_required_race_columns(
            results.where(all_not_null("driver_id")), races, "season"
        ),
        status_flags,
        "status_id",
        "left",
    )
    driver_seasons = entries.groupBy("season", "driver_id").agg(
        F.sum(points_scored()).alias("total"),
        count_if(is_win()).alias("wins"),
        count_if("mechanical").alias("failures"),
        avg(when(~col("finish_position_was_missing"), points_scored())).alias(
            "per_finish"
        ),
    )
    # Spark pushes down the rank filter, so each task shuffles only its top two rows per season.
    standings_window = Window.partitionBy("season").orderBy(
        round_points("total").desc(), desc("wins"), "driver_id"
    )
    contenders = driver_seasons.withColumn(
        "place", row_number().over(standings_window)
    ).where(col("place") <= 2)

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return (
        contenders.groupBy("season")
        .agg(
            value_at_rank(1, "driver_id").alias("champion_id"),
            value_at_rank(2, "driver_id").alias("runner_up_id"),
            (value_at_rank(1, "total") - value_at_rank(2, "total")).alias(
                "title_margin"
            ),
            value_at_rank(2, "failures").alias("mechanical_failures"),
            coalesce(
                value_at_rank(2, "failures") * value_at_rank(2, "per_finish"), lit(0.0)
            ).alias("points_lost"),
        )
        .where(all_not_null("runner_up_id"))
        .withColumn(
            "decided_by_reliability",
            round_points("points_lost") > round_points("title_margin"),
        )
    )


def era_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Summarise each engine era: season range, race and participant counts, and the share of unclassified entries."""
    return (
        with_required_race_columns(results, races, "season")
        .groupBy(era("season").alias("era"))
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count("*").alias("entries"),
            count_distinct("race_id").alias("race_count"),
            count_distinct("driver_id").alias("driver_count"),
            count_distinct("constructor_id").alias("constructor_count"),
            avg(col("finish_position_was_missing").cast("int")).alias(
                "unclassified_rate"
            ),
        )
    )
