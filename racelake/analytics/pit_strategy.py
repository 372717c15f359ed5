"""Pit strategy analytics: stop frequency, stop duration and undercut detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    min_by,
    pmod,
    try_divide,
    when,
)

from racelake.functions.nulls import all_not_null
from racelake.lakehouse.silver import with_required_race_columns, with_race_columns
from racelake.operators.joins import skew_join
from racelake.sources.schemas import DRIVER_ENTRY_KEY

UNDERCUT_LAPS = 3

_UNDERCUT_JOIN_KEYS = ("race_id", "early_lap", "late_lap", "place_at_stake")


def pit_strategy_by_decade(
    pit_stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute stops per entry and mean stop duration by decade.

    Races without pit data are excluded, because missing records do not imply zero stops.
    """
    entry_rows = results.where(all_not_null("driver_id")).select(
        *DRIVER_ENTRY_KEY, lit(True).alias("entered")
    )
    stop_rows = pit_stops.select(
        *DRIVER_ENTRY_KEY, lit(False).alias("entered"), "stop_no", "pit_stop_ms"
    )
    per_car = (
        entry_rows.unionByName(stop_rows, allowMissingColumns=True)
        .groupBy(*DRIVER_ENTRY_KEY)
        .agg(
            bool_or(~col("entered")).alias("covered"),
            bool_or("entered").cast("int").alias("entries"),
            count("stop_no").alias("stop_count"),
            count("pit_stop_ms").alias("timed_stops"),
            F.sum("pit_stop_ms").alias("total_ms"),
        )
    )
    metrics = ("entries", "stop_count", "timed_stops", "total_ms")
    sum_exprs = (
        F.sum(when(col("entries") > 0, col(metric))).alias(metric) for metric in metrics
    )
    per_race = per_car.groupBy("race_id").agg(
        bool_or("covered").alias("covered"), *sum_exprs
    )
    return (
        with_required_race_columns(
            per_race.where(col("covered") & (col("entries") > 0)), races, "season"
        )
        .groupBy((col("season") - pmod("season", lit(10))).alias("decade"))
        .agg(
            count("*").alias("race_count"),
            F.sum("entries").alias("entries"),
            F.sum("stop_count").alias("stop_count"),
            try_divide(F.sum("stop_count"), F.sum("entries")).alias("stops_per_entry"),
            try_divide(F.sum("total_ms"), F.sum("timed_stops")).alias("avg_stop_ms"),
        )
    )


def detect_undercuts(
    laps: DataFrame, pit_stops: DataFrame, within: int = UNDERCUT_LAPS
) -> DataFrame:
    """Count each pit stop's undercut ``attempts`` and ``successes`` against the car directly ahead.

    The attacker stops on ``early_lap``. The defender, one position ahead on the previous lap, next stops on
    ``late_lap``, at most ``within`` laps later. The undercut succeeds if the attacker is ahead one lap after that.

    A feed can report many cars in the same position, so attackers and defenders are not joined pairwise or sorted
    together. Instead, cars are aggregated by resulting position, and window sums over those positions give each
    attacker's attempts and successes. ``laps`` should include untimed laps, which still have a position.
    """
    candidates = _build_undercut_candidates(laps, pit_stops, within)
    outcome_keys = [*_UNDERCUT_JOIN_KEYS, "place_after"]
    # Each window partition has one row per distinct ``place_after``.
    undercut_window = Window.partitionBy(*_UNDERCUT_JOIN_KEYS)
    cars_behind_window = undercut_window.orderBy(desc("place_after")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    defender_count = F.sum("defenders")
    outcome_counts = (
        candidates.groupBy(outcome_keys)
        .agg(count_if(~col("attacks")).alias("defenders"))
        .withColumns(
            {
                "attempts": defender_count.over(undercut_window),
                "successes": coalesce(defender_count.over(cars_behind_window), lit(0)),
            }
        )
    )
    undercuts = skew_join(
        candidates.where("attacks"), outcome_counts.where("attempts > 0"), outcome_keys
    )
    return undercuts.select(
        *DRIVER_ENTRY_KEY, "early_lap", "late_lap", "attempts", "successes"
    )


def undercut_pioneers(
    attempts: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Return each constructor's undercut totals and the season of its first success.

    A driver's team in a race is taken from the result with the lowest ``result_id``.
    """
    driver_teams = results.groupBy(*DRIVER_ENTRY_KEY).agg(
        min_by("constructor_id", "result_id").alias("constructor_id")
    )
    team_attempts = skew_join(
        attempts, driver_teams.where(all_not_null("constructor_id")), DRIVER_ENTRY_KEY
    )
    return (
        with_race_columns(team_attempts, races, "season")
        .groupBy("constructor_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
            F.min(when(col("successes") > 0, col("season"))).alias(
                "first_success_season"
            ),
        )
    )


def _build_undercut_candidates(
    laps: DataFrame, pit_stops: DataFrame, within: int
) -> DataFrame:
    """Explode each stop into attacker (``attacks``) and defender candidates, with contested and resulting positions."""

    def candidate_sql(is_attacker: bool, early_offset: int, late_offset: int) -> str:
        # Offsets are in laps, relative to this car's own stop.
        return f"""struct({is_attacker} AS attacks, stop_lap + {early_offset} AS early_lap, stop_lap + {late_offset} AS late_lap,
            places[{early_offset - 1}] - {int(is_attacker)}L AS place_at_stake, places[{late_offset + 1}] AS place_after)"""

    offsets = range(1, within + 1)
    candidate_exprs = [candidate_sql(True, 0, offset) for offset in offsets] + [
        candidate_sql(False, -offset, 0) for offset in offsets
    ]
    return (
        _get_positions_around_stops(laps, pit_stops, within + 1)
        .selectExpr(
            *DRIVER_ENTRY_KEY,
            "previous_stop",
            f"inline(array({', '.join(candidate_exprs)}))",
        )
        .where(all_not_null("place_at_stake", "place_after"))
        .where("attacks OR previous_stop IS NULL OR previous_stop < early_lap")
    )


def _get_positions_around_stops(
    laps: DataFrame, pit_stops: DataFrame, max_offset: int
) -> DataFrame:
    """Return each ``stop_lap`` with ``previous_stop`` and ``places``, a map of lap offset to best reported position."""
    stops = (
        pit_stops.where(all_not_null("lap"))
        .selectExpr(*DRIVER_ENTRY_KEY, "bigint(lap) AS stop_lap")
        .distinct()
    )
    # Each window partition has one row per pit stop lap of one car.
    stops = stops.withColumn(
        "previous_stop",
        lag("stop_lap").over(Window.partitionBy(*DRIVER_ENTRY_KEY).orderBy("stop_lap")),
    )
    map_entries = (
        f"{offset}, min(lap_position) FILTER (WHERE lap - stop_lap = {offset})"
        for offset in range(-max_offset, max_offset + 1)
    )
    return (
        skew_join(laps, stops, DRIVER_ENTRY_KEY)
        .where(F.abs(col("lap") - col("stop_lap")) <= max_offset)
        .groupBy(*DRIVER_ENTRY_KEY, "stop_lap", "previous_stop")
        .agg(expr(f"map({', '.join(map_entries)}) AS places"))
    )
