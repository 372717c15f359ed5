"""Race winners and driver rankings by win count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, desc_nulls_last

from racelake.functions.racing import is_win
from racelake.lakehouse.silver import with_race_columns
from racelake.operators.joins import skew_join
from racelake.operators.ordered import top_n_rows


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return one row per winning result of a known driver, with the driver's name and the race's season."""
    wins = results.where(is_win())
    wins_with_names = skew_join(
        wins, drivers.select("driver_id", "driver_name"), "driver_id"
    )
    return with_race_columns(wins_with_names, races, "season").select(
        "result_id", "race_id", "season", "driver_id", "driver_name", "constructor_id"
    )


def wins_per_driver(winners: DataFrame) -> DataFrame:
    """Return the win count and first and latest winning season per name. Drivers who share a name are combined."""
    return winners.groupBy("driver_name").agg(
        count("*").alias("race_wins"),
        F.min("season").alias("first_win"),
        F.max("season").alias("latest_win"),
    )


def top_winners(winners: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` driver names by wins, breaking ties by latest winning season, then by name."""
    sort_order = [desc("race_wins"), desc_nulls_last("latest_win"), asc("driver_name")]
    return top_n_rows(wins_per_driver(winners), sort_order, limit, "place")
