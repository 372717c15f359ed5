"""Point-in-time features for drivers and constructors.

History is ordered by season, round and then race id, because ids are not chronological, and always excludes the
current race. Each calendar round forms a separate block, so even a driver or constructor that appears in every
race of every championship is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lag,
    size,
    struct,
    try_divide,
)

from racelake.functions.nulls import all_not_null
from racelake.functions.racing import is_podium
from racelake.lakehouse.silver import (
    QUALIFYING_SESSIONS,
    with_required_race_columns,
    with_race_columns,
)
from racelake.operators.joins import skew_join
from racelake.operators.ordered import (
    Ordering,
    last_n_before,
    with_lookback_measures,
    sum_before,
    with_running_measures,
)
from racelake.sources.schemas import DRIVER_ENTRY_KEY, TEAM_ENTRY_KEY

CALENDAR_COLUMNS = ("season", "race_round")
Q3_PLACES = 10
Q3_RATE_RACES = 5
FORM_RACES = 3


def race_ordering(*keys: str) -> Ordering:
    """Return a chronological race ordering partitioned by ``keys``."""
    return Ordering(keys, CALENDAR_COLUMNS, ["race_id"])


def qualifying_entries(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Return one row per race and driver with a qualifying position, labelled with ``in_q3``.

    Races without a season or round are excluded. Deduplication keeps the best position and its constructor,
    breaking ties by the lowest ``qualify_id``.
    """
    best_positions = (
        qualifying.where(all_not_null("driver_id", "qualifying_position"))
        .groupBy(*DRIVER_ENTRY_KEY)
        .agg(
            F.min(struct("qualifying_position", "qualify_id", "constructor_id")).alias(
                "best"
            )
        )
    )
    in_q3 = (col("best.qualifying_position") <= Q3_PLACES).cast("int").alias("in_q3")
    entries = best_positions.select(*DRIVER_ENTRY_KEY, "best.constructor_id", in_q3)
    return with_race_columns(entries, races, *CALENDAR_COLUMNS, "circuit_id").where(
        all_not_null(*CALENDAR_COLUMNS)
    )


def with_q3_rate(entries: DataFrame, lookback: int = Q3_RATE_RACES) -> DataFrame:
    """Add ``q3_rate``, the rolling mean of ``in_q3`` over a driver's prior entries, and their count, ``prior_races``."""

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        prior_window = window.rowsBetween(-lookback, -1)
        return {
            "prior_races": count("in_q3").over(prior_window).cast("int"),
            "q3_rate": avg("in_q3").over(prior_window),
        }

    return with_lookback_measures(
        entries, race_ordering("driver_id"), lookback, build_measures
    )


def points_form(
    standings: DataFrame, races: DataFrame, entity_key: str, lookback: int = FORM_RACES
) -> DataFrame:
    """Derive per-race points and recent form from cumulative season totals, by ``driver_id`` or ``constructor_id``.

    ``race_points`` is the change in the season total, and ``points_form`` is its rolling sum over the entity's prior
    races. Duplicate standings are resolved by taking the highest total.
    """

    def lag_standings(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": array(
                *(
                    lag("standing", offset).over(window)
                    for offset in range(1, lookback + 2)
                )
            )
        }

    return with_lookback_measures(
        _totals(standings, races, entity_key),
        race_ordering(entity_key),
        lookback + 1,
        lag_standings,
    ).select(
        "race_id",
        entity_key,
        expr(_points_earned_sql("standing", "earlier[0]")).alias("race_points"),
        _sum_recent_points("earlier", lookback).alias("points_form"),
    )


def with_pre_race_form(
    entries: DataFrame, standings: DataFrame, races: DataFrame, entity_type: str
) -> DataFrame:
    """Add the pre-race ``<entity_type>_form`` of each entry's driver or constructor, plus ``q3_rate`` for drivers.

    This is an as-of join: entries and standings are unioned into one timeline per entity, where a race's entries sort
    before its standing. An entry does not need a standing for its own race. Null ``in_q3`` labels are excluded from rates.
    """
    entity_key = f"{entity_type}_id"
    timeline = entries.unionByName(
        _totals(standings, races, entity_key), allowMissingColumns=True
    )
    measures = {"standings": last_n_before("standing", FORM_RACES + 1)}
    feature_cols = {f"{entity_type}_form": _sum_recent_points("standings", FORM_RACES)}
    if entity_type == "driver":
        measures["labels"] = last_n_before("in_q3", Q3_RATE_RACES)
        feature_cols["q3_rate"] = try_divide(
            size(array_remove("labels", 0)), size("labels")
        )
    history = with_running_measures(
        timeline,
        Ordering([entity_key], CALENDAR_COLUMNS, ["race_id", "standing"]),
        **measures,
    )
    return (
        history.where(isnull("standing"))
        .withColumns(feature_cols)
        .drop("standing", *measures)
    )


def gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Compute each row's gap in milliseconds to the race's fastest qualifying time, per session and for its best time."""
    time_cols = {
        f"{session}_gap_ms": f"{session}_ms" for session in QUALIFYING_SESSIONS
    }
    time_cols["best_gap_ms"] = "best_qualifying_ms"
    pole_times = qualifying.groupBy("race_id").agg(
        *(F.min(time_col).alias(f"pole_{time_col}") for time_col in time_cols.values())
    )
    gaps = (
        (col(time_col) - col(f"pole_{time_col}")).alias(gap_col)
        for gap_col, time_col in time_cols.items()
    )
    return skew_join(qualifying, pole_times, "race_id", "left").select(
        "qualify_id", *DRIVER_ENTRY_KEY, *gaps
    )


def circuit_podium_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the podium rate in prior races at the same circuit, per race and constructor with a classified finish."""
    return podium_rates(results.where(all_not_null("finish_position")), races)


def podium_rates(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Compute ``circuit_podium_rate`` for any entries. Those with no finish position get a rate but do not affect any.

    Entries are first aggregated per race and constructor, to prevent leakage from a team-mate's result in the same race.
    """
    per_race = (
        entries.where(all_not_null("constructor_id"))
        .groupBy(*TEAM_ENTRY_KEY)
        .agg(
            count("finish_position").alias("entries"),
            count_if(is_podium()).alias("podiums"),
        )
    )
    circuit_results = with_required_race_columns(
        per_race, races, *CALENDAR_COLUMNS, "circuit_id"
    )
    prior_totals = {
        "prior_entries": sum_before("entries"),
        "prior_podiums": sum_before("podiums"),
    }
    return with_running_measures(
        circuit_results, race_ordering("constructor_id", "circuit_id"), **prior_totals
    ).select(
        *TEAM_ENTRY_KEY,
        "circuit_id",
        *prior_totals,
        try_divide("prior_podiums", "prior_entries").alias("podium_rate"),
    )


def with_standing_before(
    entries: DataFrame, standings: DataFrame, races: DataFrame
) -> DataFrame:
    """Add the driver's latest championship position from an earlier round of the same season.

    ``standing_before`` is that position and ``standing_round`` is its round. Both are null in a season's first round.
    """
    per_round = (
        with_required_race_columns(
            standings.where(all_not_null("driver_id", "standing_position")),
            races,
            *CALENDAR_COLUMNS,
        )
        .groupBy("driver_id", *CALENDAR_COLUMNS)
        .agg(F.min("standing_position").alias("place"))
    )
    # The collected list is bounded by the number of rounds in a season.
    positions = collect_list(struct("race_round", "place")).alias("places")
    per_season = per_round.groupBy("driver_id", "season").agg(positions)
    latest_standing = array_max(
        F.filter("places", lambda standing: standing["race_round"] < col("race_round"))
    )
    return (
        skew_join(
            with_race_columns(entries, races, *CALENDAR_COLUMNS),
            per_season,
            ["driver_id", "season"],
            "left",
        )
        .withColumn("places", latest_standing)
        .withColumns(
            {
                "standing_round": col("places.race_round"),
                "standing_before": col("places.place"),
            }
        )
        .drop("places")
    )


def _totals(standings: DataFrame, races: DataFrame, entity_key: str) -> DataFrame:
    """Return one ``standing`` struct (season, total points) per entity and race with a known season and round."""
    totals = (
        standings.where(all_not_null(entity_key, "points"))
        .groupBy("race_id", entity_key)
        .agg(F.max("points").alias("total"))
    )
    return (
        with_required_race_columns(totals, races, *CALENDAR_COLUMNS)
        .withColumn("standing", struct("season", "total"))
        .drop("total")
    )


def _points_earned_sql(current: str, previous: str) -> str:
    return f"({current}.total - if({previous}.season = {current}.season, {previous}.total, 0))"


def _sum_recent_points(standings_col: str, lookback: int) -> Column:
    """Sum recent race points from a latest-first standings array. Null if it is empty; missing older races count as 0."""
    latest, *older = (
        _points_earned_sql(
            f"get({standings_col}, {i})", f"get({standings_col}, {i + 1})"
        )
        for i in range(lookback)
    )
    return expr(" + ".join([latest, *(f"coalesce({points}, 0)" for points in older)]))
