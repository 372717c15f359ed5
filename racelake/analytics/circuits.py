"""Circuit reports: points, grid position, race pace, home advantage and wet-weather performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    rank,
    trim,
    when,
)

from racelake.analytics.laps import pace_ranks
from racelake.functions.nulls import all_not_null
from racelake.functions.racing import (
    round_points,
    era,
    is_podium,
    points_scored,
    started_on_grid,
)
from racelake.functions.statistics import correlation, welch_t
from racelake.lakehouse.silver import with_required_race_columns, with_race_columns
from racelake.operators.joins import skew_join
from racelake.sources.schemas import DRIVER_ENTRY_KEY, TEAM_ENTRY_KEY

# The circuits where it has rained most often, by circuit_ref.
WET_CIRCUITS = ("spa", "interlagos", "suzuka")

# 2^12 registers give a standard error of about 1.6 percent.
_HLL_LG_CONFIG_K = 12


def circuit_profitability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Rank circuits for each constructor by mean points per race, and add each circuit's mean over all teams."""
    per_race = (
        results.where(all_not_null("constructor_id"))
        .groupBy(*TEAM_ENTRY_KEY)
        .agg(F.sum(points_scored()).alias("points"))
    )
    team_entries = with_required_race_columns(per_race, races, "circuit_id")
    per_team = team_entries.groupBy("constructor_id", "circuit_id").agg(
        count("*").alias("race_count"), avg("points").alias("avg_points")
    )
    per_circuit = team_entries.groupBy("circuit_id").agg(
        avg("points").alias("circuit_avg_points")
    )
    # Each window partition has one row per circuit.
    rank_window = Window.partitionBy("constructor_id").orderBy(
        round_points("avg_points").desc()
    )
    return skew_join(
        per_team.withColumn("circuit_rank", rank().over(rank_window)),
        per_circuit,
        "circuit_id",
    )


def grid_to_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the mean finish and places gained by circuit, era and grid position, including retirements."""
    starts = with_required_race_columns(
        results.where(started_on_grid() & all_not_null("position_order")),
        races,
        "circuit_id",
        "season",
    )
    return starts.groupBy("circuit_id", era("season").alias("era"), "grid").agg(
        count("*").alias("start_count"),
        avg("position_order").alias("avg_finish"),
        avg(col("grid").cast("long") - col("position_order")).alias(
            "avg_places_gained"
        ),
    )


def grid_podium_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the share of starts that end on the podium, by circuit and grid position."""
    starts = with_required_race_columns(
        results.where(started_on_grid() & all_not_null("finish_position")),
        races,
        "circuit_id",
    )
    return (
        starts.groupBy("circuit_id", "grid")
        .agg(count("*").alias("start_count"), count_if(is_podium()).alias("podiums"))
        .withColumn("podium_rate", col("podiums") / col("start_count"))
    )


def qualifying_vs_race_pace(
    results: DataFrame, races: DataFrame, laps: DataFrame
) -> DataFrame:
    """Compute the correlation of finishing position with grid position and with race pace rank, per circuit."""
    starts = with_required_race_columns(
        results.where(started_on_grid() & all_not_null("position_order")),
        races,
        "circuit_id",
    )
    return (
        skew_join(starts, pace_ranks(laps), DRIVER_ENTRY_KEY)
        .groupBy("circuit_id")
        .agg(
            count("*").alias("entries"),
            correlation("grid", "position_order").alias("grid_corr"),
            correlation("pace_rank", "position_order").alias("pace_corr"),
        )
    )


def home_advantage(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    circuits: DataFrame,
    country_lookup: DataFrame | None = None,
) -> DataFrame:
    """Compare each driver's mean points at home and away, with Welch's t statistic for the difference.

    Country names are trimmed and compared case-insensitively. If ``nationality`` is not a country name, pass
    ``country_lookup`` with one row per ``nationality`` mapping it to a ``country``.
    """
    nationalities = drivers.select("driver_id", "nationality")
    if country_lookup is not None:
        with_country = skew_join(
            nationalities,
            country_lookup.select("nationality", "country"),
            "nationality",
            "left",
        )
        nationalities = with_country.select(
            "driver_id", coalesce("country", "nationality").alias("nationality")
        )
    race_countries = skew_join(
        races, _normalize_country(circuits, "circuit_id", "country"), "circuit_id"
    )
    entries = skew_join(
        with_required_race_columns(results, race_countries, "country"),
        _normalize_country(nationalities, "driver_id", "nationality"),
        "driver_id",
    )
    is_home = col("nationality") == col("country")
    home_points = when(is_home, points_scored())
    away_points = when(~is_home, points_scored())
    return (
        entries.groupBy("driver_id")
        .agg(
            count(home_points).alias("home_entries"),
            count(away_points).alias("away_entries"),
            avg(home_points).alias("home_avg_points"),
            avg(away_points).alias("away_avg_points"),
            (avg(home_points) - avg(away_points)).alias("points_difference"),
            welch_t(home_points, away_points).alias("t_statistic"),
        )
        .where((col("home_entries") > 0) & (col("away_entries") > 0))
    )


def wet_circuit_performance(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    wet_circuits: Sequence[str] = WET_CIRCUITS,
) -> DataFrame:
    """Compare each constructor's mean points at wet circuits with its overall mean for the same season."""
    wet_flags = circuits.select(
        "circuit_id", col("circuit_ref").isin(list(wet_circuits)).alias("wet")
    )
    flagged_races = skew_join(races, wet_flags, "circuit_id", "left")
    entries = with_race_columns(results, flagged_races, "season", "wet").where(
        all_not_null("constructor_id", "season")
    )
    return (
        entries.groupBy("constructor_id", "season")
        .agg(
            count_if("wet").alias("wet_entries"),
            count("*").alias("season_entries"),
            avg(when(col("wet"), points_scored())).alias("wet_avg_points"),
            avg(points_scored()).alias("season_avg_points"),
        )
        .where(col("wet_entries") > 0)
        .withColumn("wet_delta", col("wet_avg_points") - col("season_avg_points"))
    )


def approx_circuit_participants(results: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate distinct driver and constructor counts per circuit using HyperLogLog sketches."""

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K))

    return (
        with_required_race_columns(results, races, "circuit_id")
        .groupBy("circuit_id")
        .agg(
            count("*").alias("entries"),
            approx_distinct("driver_id").alias("approx_drivers"),
            approx_distinct("constructor_id").alias("approx_constructors"),
        )
    )


def _normalize_country(df: DataFrame, id_column: str, country_column: str) -> DataFrame:
    return df.where(all_not_null(country_column)).select(
        id_column, lower(trim(country_column)).alias(country_column)
    )
