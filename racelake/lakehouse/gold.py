"""Gold layer: a star schema with a race results fact table and three dimensions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    lit,
    try_element_at,
)

from racelake.concurrency import parallel_map, run_concurrently
from racelake.functions.racing import era
from racelake.lakehouse.layer import Layer, LazyLayer
from racelake.lakehouse.silver import publish_by_season, with_race_columns
from racelake.operators.joins import FanOutJoin, skew_join
from racelake.sources.schemas import DRIVER_ENTRY_KEY, TEAM_ENTRY_KEY

# Track surface by exact country name, and the default for all other countries.
SURFACES = {
    "Monaco": "street",
    "Singapore": "street",
    "Azerbaijan": "street",
    "United States": "mixed/permanent",
    "United Kingdom": "permanent",
    "Italy": "permanent",
    "Belgium": "permanent",
}
UNKNOWN_SURFACE = "unknown / requires enrichment"

# The sources keep no history of driver attributes, so each driver has one version that is always valid.
VALID_FROM = date(1900, 1, 1)
VALID_UNTIL = date(9999, 12, 31)

# Fact table columns, in output order.
FACT_COLUMNS = """
    race_id season race_round race_name race_date circuit_id driver_id constructor_id
    grid finish_position position_order points laps race_duration_ms
    fastest_lap fastest_lap_ms fastest_lap_speed status_id status_text
    qualifying_position q1_ms q2_ms q3_ms best_qualifying_ms
    driver_championship_points driver_championship_position driver_wins_to_date
    constructor_championship_points constructor_championship_position constructor_wins_to_date
    pit_stop_count total_pit_stop_ms avg_pit_stop_ms
    finish_position_was_missing race_time_was_missing race_ms_was_missing
""".split()

_AUDIT_COLUMNS = ("ingested_at", "source_file")


def pit_summary(pit_stops: DataFrame) -> DataFrame:
    """Aggregate pit stops per race and driver: the count of non-null ``stop_no``, and the total and mean duration."""
    return pit_stops.groupBy(*DRIVER_ENTRY_KEY).agg(
        count("stop_no").alias("pit_stop_count"),
        F.sum("pit_stop_ms").alias("total_pit_stop_ms"),
        avg("pit_stop_ms").alias("avg_pit_stop_ms"),
    )


def career_spans(results: DataFrame, races: DataFrame, key_column: str) -> DataFrame:
    """Return ``first_season``, ``last_season`` and distinct ``race_count`` per ``driver_id`` or ``constructor_id``."""
    appearances = with_race_columns(
        results.select(key_column, "race_id").distinct(), races, "season"
    )
    return appearances.groupBy(key_column).agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count("race_id").alias("race_count"),
    )


def fact_race_result(silver: Layer) -> DataFrame:
    """Join each result to its race, status, pit stops, qualifying and post-race driver and constructor standings.

    Nothing is deduplicated: a duplicate qualifying or standings key fans out to one row per combination, and
    ``quality.repeated_keys`` lists such keys. Those joins run last, so the others never process the extra rows.
    All per-race driver data is added in one join, and the constructor standings in a second.
    """
    results = silver["results"]
    races = silver["races"]
    df = with_race_columns(
        results, races, "season", "race_round", "race_name", "race_date", "circuit_id"
    )
    df = skew_join(
        df, silver["statuses"].select("status_id", "status_text"), "status_id", "left"
    )
    qualifying_columns = (
        "qualifying_position",
        "q1_ms",
        "q2_ms",
        "q3_ms",
        "best_qualifying_ms",
    )
    qualifying = silver["qualifying"].selectExpr(
        "qualify_id AS row_id", *DRIVER_ENTRY_KEY, *qualifying_columns
    )
    driver_join, team_join = run_concurrently(
        results.sparkSession,
        lambda: FanOutJoin(
            DRIVER_ENTRY_KEY,
            qualifying,
            _select_standings(silver, "driver"),
            unique=[pit_summary(silver["pit_stops"])],
        ),
        lambda: FanOutJoin(TEAM_ENTRY_KEY, _select_standings(silver, "constructor")),
    )
    return (
        team_join.left_join(driver_join.left_join(df))
        .fillna({"pit_stop_count": 0})
        .selectExpr(FACT_COLUMNS)
    )


def dim_driver(silver: Layer) -> DataFrame:
    """Build the driver dimension with career spans, which are null for drivers who never raced."""
    spans = career_spans(silver["results"], silver["races"], "driver_id")
    return skew_join(silver["drivers"], spans, "driver_id", "left").select(
        "driver_id",
        "driver_ref",
        "driver_name",
        "car_number",
        "code",
        "dob",
        "nationality",
        col("first_season").alias("career_start_year"),
        col("last_season").alias("career_end_year"),
        "race_count",
        lit(VALID_FROM.isoformat()).cast("date").alias("effective_start_date"),
        lit(VALID_UNTIL.isoformat()).cast("date").alias("effective_end_date"),
        lit(True).alias("is_current"),
        *_AUDIT_COLUMNS,
    )


def dim_constructor(silver: Layer) -> DataFrame:
    """Build the constructor dimension with each constructor's season span and the engine era of its first season."""
    spans = career_spans(silver["results"], silver["races"], "constructor_id")
    return skew_join(silver["constructors"], spans, "constructor_id", "left").select(
        "constructor_id",
        "constructor_ref",
        "constructor_name",
        "nationality",
        "first_season",
        "last_season",
        "race_count",
        era("first_season").alias("era_classification"),
        *_AUDIT_COLUMNS,
    )


def dim_circuit(silver: Layer, surfaces: Mapping[str, str] = SURFACES) -> DataFrame:
    """Build the circuit dimension, looking up the surface type by country in ``surfaces``."""
    lookup = create_map(
        *(lit(text) for pair in surfaces.items() for text in pair)
    ).cast("map<string,string>")
    surface = coalesce(try_element_at(lookup, "country"), lit(UNKNOWN_SURFACE)).alias(
        "surface_type"
    )
    return silver["circuits"].select(
        "circuit_id",
        "circuit_ref",
        "circuit_name",
        "locality",
        "country",
        "lat",
        "lng",
        "alt",
        surface,
        *_AUDIT_COLUMNS,
    )


GOLD_TABLES = {
    "fact_race_result": fact_race_result,
    "dim_driver": dim_driver,
    "dim_constructor": dim_constructor,
    "dim_circuit": dim_circuit,
}


def build_star_schema(silver: Layer) -> Layer:
    """Return the four gold tables as a lazy layer, without writing them."""
    return LazyLayer(GOLD_TABLES, lambda table: GOLD_TABLES[table](silver))


def publish_gold_table(silver: Layer, table: str, gold_dir: str) -> DataFrame:
    """Build one gold table and overwrite it in ``gold_dir``. The fact table is partitioned by season."""
    return publish_by_season(GOLD_TABLES[table](silver), f"{gold_dir}/{table}")


def publish_gold(silver: Layer, gold_dir: str) -> Layer:
    """Build and overwrite all four gold tables."""
    spark = silver["races"].sparkSession
    return parallel_map(
        spark, lambda table: publish_gold_table(silver, table, gold_dir), GOLD_TABLES
    )


def _select_standings(silver: Layer, entity: str) -> DataFrame:
    return silver[f"{entity}_standings"].select(
        col("standing_id").alias("row_id"),
        "race_id",
        f"{entity}_id",
        col("points").alias(f"{entity}_championship_points"),
        col("standing_position").alias(f"{entity}_championship_position"),
        col("wins").alias(f"{entity}_wins_to_date"),
    )
