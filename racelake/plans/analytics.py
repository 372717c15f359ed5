"""Reports on winners, laps, circuits, pit strategy and championships."""

from pyspark.sql import DataFrame, SparkSession

from racelake.analytics import (
    championships,
    circuits,
    effects,
    laps,
    pit_strategy,
    questions,
    stints,
    winners,
)
from racelake.lakehouse.build import open_lakehouse, silver_tables
from racelake.lakehouse.layer import register_views
from racelake.lakehouse.silver import with_race_columns
from racelake.operators.ordered import top_n_rows
from racelake.sources.archive import read_archived
from racelake.sources.storage import create_work_folder

FASTEST_LAP_OF_EACH_RACE = """
SELECT * EXCEPT (place)
FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY fastest_lap_ms, fastest_lap_number, driver_id) AS place
      FROM fastest_lap_df)
WHERE place = 1
"""


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every win by a known driver, with its race, season and team."""
    return winners.race_winners(
        *silver_tables(spark, data_dir, "results", "races", "drivers")
    )


def wins_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winning driver's win count, with their first and latest winning season."""
    return winners.wins_per_driver(race_winners(spark, data_dir))


def top_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drivers with the most race wins, with their first and latest winning season."""
    return winners.top_winners(race_winners(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first results by season, round and finishing order, to spot-check a load. Nulls sort first."""
    race_cols = ("season", "race_round", "race_name")
    results = with_race_columns(
        *silver_tables(spark, data_dir, "results", "races"), *race_cols
    )
    preview_df = results.select(
        "result_id",
        *race_cols,
        "driver_id",
        "constructor_id",
        "position_order",
        "points"
    )
    order_by = ["season", "race_round", "position_order", "result_id"]
    return top_n_rows(preview_df, order_by, rows, "row_no").select(
        "row_no", *preview_df.columns
    )


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest lap per race, and register the views ``lap_times_view`` and ``fastest_lap_df``."""
    views = laps.build_lap_views(*silver_tables(spark, data_dir, "lap_times"))
    register_views(views)
    return views["fastest_lap_df"]


def fastest_lap_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``fastest_lap_df`` view with Spark SQL for each race's single fastest lap and its driver."""
    fastest_laps(spark, data_dir)
    return spark.sql(FASTEST_LAP_OF_EACH_RACE)


def fastest_laps_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest lap per race, parsed directly from the raw CSV lines of a lap upload."""
    return laps.fastest_laps(
        laps.parse_lap_lines(read_archived(spark, data_dir, "csv_lines"))
    )


def fastest_lap_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each circuit's fastest race lap across seasons and eras."""
    return laps.fastest_lap_trends(*silver_tables(spark, data_dir, "results", "races"))


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quantiles per circuit and season."""
    return laps.lap_time_quantiles(
        *silver_tables(spark, data_dir, "lap_times", "races")
    )


def lap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lap with its elapsed race time and an event time offset from the scheduled start."""
    lakehouse = open_lakehouse(spark, data_dir)
    return laps.lap_events(lakehouse.silver["lap_times"], lakehouse.bronze["races"])


def circuit_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank circuits for each constructor by average points per race."""
    return circuits.circuit_profitability(
        *silver_tables(spark, data_dir, "results", "races")
    )


def grid_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average finishing position for each grid position, by circuit and era."""
    return circuits.grid_to_finish(*silver_tables(spark, data_dir, "results", "races"))


def grid_podium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podium rate for each grid position, by circuit."""
    return circuits.grid_podium_rate(
        *silver_tables(spark, data_dir, "results", "races")
    )


def qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how grid position and race pace correlate with finishing order at each circuit."""
    return circuits.qualifying_vs_race_pace(
        *silver_tables(spark, data_dir, "results", "races", "lap_times")
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each driver scores significantly more points in their home country."""
    return circuits.home_advantage(
        *silver_tables(spark, data_dir, "results", "races", "drivers", "circuits")
    )


def wet_circuit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each constructor's average points at historically wet circuits with its season average."""
    return circuits.wet_circuit_performance(
        *silver_tables(spark, data_dir, "results", "races", "circuits")
    )


def approx_circuit_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of drivers and constructors per circuit."""
    return circuits.approx_circuit_participants(
        *silver_tables(spark, data_dir, "results", "races")
    )


def pit_strategy_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pit stop counts and durations by decade."""
    return pit_strategy.pit_strategy_by_decade(
        *silver_tables(spark, data_dir, "pit_stops", "results", "races")
    )


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pace and per-lap degradation of each stint, to inform pit stop timing."""
    return stints.stint_pace(*silver_tables(spark, data_dir, "lap_times", "pit_stops"))


def undercut_pioneers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's undercut attempts (pitting before the car ahead to pass it) and first success."""
    lakehouse = open_lakehouse(spark, data_dir)
    attempts = pit_strategy.detect_undercuts(
        lakehouse.bronze["lap_times"], lakehouse.silver["pit_stops"]
    )
    return pit_strategy.undercut_pioneers(
        attempts, lakehouse.silver["results"], lakehouse.silver["races"]
    )


def constructor_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive seasons in which a constructor scored the most points."""
    return championships.constructor_dominance(
        *silver_tables(spark, data_dir, "results", "races")
    )


def reliability_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the seasons in which mechanical failures cost the runner-up the title."""
    return championships.reliability_title_impact(
        *silver_tables(spark, data_dir, "results", "races", "statuses")
    )


def era_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize races, participants and the share of unclassified cars for each of the five engine eras."""
    return championships.era_summary(
        *silver_tables(spark, data_dir, "results", "races")
    )


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver and team effects on points per entry, each controlling for the other."""
    return effects.driver_team_effects(
        *silver_tables(spark, data_dir, "results", "races", "drivers", "constructors")
    )


def analyst_sql_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the eleven management SQL queries against views, publish each result, and return all values unpivoted."""
    register_views(questions.build_analyst_views(open_lakehouse(spark, data_dir)))
    return questions.unpivot_query_results(
        questions.publish_query_results(
            spark, out_dir or create_work_folder(spark, "answers")
        )
    )
