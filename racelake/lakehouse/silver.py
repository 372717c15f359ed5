"""Silver layer: bronze tables with descriptive column names, null flags, times in milliseconds and a season column."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, least

from racelake.concurrency import parallel_map
from racelake.functions.nulls import missing_flags, all_not_null
from racelake.functions.times import lap_time_to_ms, race_time_to_ms
from racelake.lakehouse.layer import Layer, LazyLayer
from racelake.operators.joins import skew_join
from racelake.sources.parquet import publish, overwrite_partitions
from racelake.sources.schemas import SOURCE_SCHEMAS, column_types

QUALIFYING_SESSIONS = ("q1", "q2", "q3")

_RACE_COLUMNS = (
    "race_id",
    "season",
    "race_round",
    "circuit_id",
    "full_name",
    "race_date",
)
_RESULT_NULL_FLAG_COLUMNS = (
    "finish_position",
    "race_time",
    "race_ms",
    "fastest_lap",
    "fastest_lap_rank",
    "fastest_lap_time",
    "fastest_lap_speed",
)
_COLUMN_RENAMES = {
    "circuits": {"full_name": "circuit_name"},
    "constructors": {"full_name": "constructor_name"},
    "pit_stops": {"stop_ms": "pit_stop_ms"},
    "races": {"full_name": "race_name"},
}


def clean_races(races: DataFrame) -> DataFrame:
    """Drop the session schedule and URL columns."""
    return races.drop(
        *(
            name
            for name in column_types(SOURCE_SCHEMAS["races"])
            if name not in _RACE_COLUMNS
        )
    )


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Add ``driver_name``: forename and surname separated by a space, skipping nulls."""
    return drivers.withColumn("driver_name", concat_ws(" ", "forename", "surname"))


def clean_results(results: DataFrame) -> DataFrame:
    """Fill null finish positions from ``position_order``, and parse race and fastest lap times to milliseconds.

    The null flags reflect the raw values, so ``finish_position_was_missing`` still identifies unclassified cars.
    """
    return results.withColumns(
        {
            "finish_position": coalesce("finish_position", "position_order"),
            "race_duration_ms": coalesce("race_ms", race_time_to_ms("race_time")),
            "fastest_lap_ms": lap_time_to_ms("fastest_lap_time"),
            **missing_flags(*_RESULT_NULL_FLAG_COLUMNS),
        }
    )


def clean_qualifying(qualifying: DataFrame) -> DataFrame:
    """Parse each session's time to milliseconds and add the driver's best time."""
    session_times = {
        f"{session}_ms": lap_time_to_ms(session) for session in QUALIFYING_SESSIONS
    }
    parsed = qualifying.withColumns(
        {**missing_flags(*QUALIFYING_SESSIONS), **session_times}
    )
    return parsed.withColumn("best_qualifying_ms", least(*session_times))


def with_lap_time_ms(laps: DataFrame) -> DataFrame:
    """Add ``lap_time_ms`` from ``lap_ms``, falling back to the parsed ``lap_time``; null if neither is available."""
    lap_time_ms = coalesce("lap_ms", lap_time_to_ms("lap_time"))
    return laps.withColumns(
        {"lap_time_ms": lap_time_ms, **missing_flags("lap_time", "lap_ms")}
    )


def clean_laps(laps: DataFrame) -> DataFrame:
    """Drop laps without a usable time. This is the only silver table that filters out rows."""
    return with_lap_time_ms(laps).where(all_not_null("lap_time_ms"))


_CLEANERS = {
    "drivers": clean_drivers,
    "lap_times": clean_laps,
    "qualifying": clean_qualifying,
    "races": clean_races,
    "results": clean_results,
}


def conform(bronze: Layer) -> Layer:
    """Clean every bronze table using only row-level transformations, without a shuffle."""

    def conform_table(table: str) -> DataFrame:
        df = _CLEANERS[table](bronze[table]) if table in _CLEANERS else bronze[table]
        return (
            df.withColumnsRenamed(_COLUMN_RENAMES[table])
            if table in _COLUMN_RENAMES
            else df
        )

    return LazyLayer(bronze, conform_table)


def with_race_columns(df: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Left join the given race columns on ``race_id``; they are null if no race matches.

    Columns that ``df`` already has, like the season of a published silver table, need no join.
    """
    missing_columns = [column for column in columns if column not in df.columns]
    return (
        skew_join(df, races.select("race_id", *missing_columns), "race_id", "left")
        if missing_columns
        else df
    )


def with_required_race_columns(
    df: DataFrame, races: DataFrame, *columns: str
) -> DataFrame:
    """Add the given race columns and drop rows where any of them is null."""
    return with_race_columns(df, races, *columns).where(all_not_null(*columns))


def with_seasons(silver: Layer) -> Layer:
    """Add the race's ``season`` to every table that has a ``race_id``."""

    def add_season(table: str) -> DataFrame:
        df = silver[table]
        return (
            with_race_columns(df, silver["races"], "season")
            if "race_id" in df.columns
            else df
        )

    return LazyLayer(silver, add_season)


def publish_by_season(df: DataFrame, path: str, *, rebalance: bool = True) -> DataFrame:
    """Overwrite a table, partitioned by ``season`` if it has that column."""
    return publish(
        df, path, ["season"] if "season" in df.columns else [], rebalance=rebalance
    )


def overwrite_season_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the season partitions present in ``df``, and return the full updated table."""
    return overwrite_partitions(df, path, ["season"])


def publish_silver(
    bronze: Layer, silver_dir: str, unshuffled: Collection[str] = ()
) -> Layer:
    """Conform all bronze tables, add ``season`` to those with a ``race_id``, and overwrite them in ``silver_dir``.

    Tables in ``unshuffled`` are not rebalanced by season first: each task writes its own files for each season.
    """
    silver = with_seasons(conform(bronze))

    def publish_table(table: str) -> DataFrame:
        return publish_by_season(
            silver[table], f"{silver_dir}/{table}", rebalance=table not in unshuffled
        )

    return parallel_map(silver["races"].sparkSession, publish_table, silver)
