"""Column expressions for engine eras, wins, podiums and points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

# First season of each engine era. All earlier seasons are pre-turbo.
FIRST_ERA = "pre-turbo"
ERA_STARTS = {"turbo": 1977, "V10": 1989, "V8": 2006, "hybrid": 2014}

PODIUM_PLACES = 3
POINTS_DECIMALS = 9


def era(season: str) -> Column:
    """Return the engine era of a season, or null if the season is null."""
    label = when(isnotnull(season), FIRST_ERA)
    for name, start_season in ERA_STARTS.items():
        label = when(col(season) >= start_season, name).otherwise(label)
    return label


def is_win() -> Column:
    """Return whether a result ranks first among all entries in its race."""
    return col("position_order") == 1


def is_podium() -> Column:
    """Return whether a cleaned result is in the top three, or null if it has no finish position."""
    return col("finish_position") <= PODIUM_PLACES


def started_on_grid() -> Column:
    """Return whether a car had a grid position. Grid 0 means a pit-lane start or no start."""
    return col("grid") > 0


def points_scored() -> Column:
    """Return a result's points, treating null as 0."""
    return coalesce("points", lit(0.0))


def round_points(points: Column | str) -> Column:
    """Round points for ranking so that floating-point summation order never breaks a tie."""
    return F.round(points, POINTS_DECIMALS)
