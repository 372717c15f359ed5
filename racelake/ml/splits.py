"""Training, cross-validation and holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

HOLDOUT_SEASONS = (2022, 2024)
NUM_FOLDS = 5


def is_holdout(seasons: tuple[int, int] = HOLDOUT_SEASONS) -> Column:
    """Return whether a row's season is within the inclusive holdout range."""
    return col("season").between(*seasons)


def race_fold(num_folds: int | Column = NUM_FOLDS) -> Column:
    """Assign a cross-validation fold by race. Labels within a race are interdependent, so its rows share a fold."""
    return pmod(xxhash64("race_id"), lit(num_folds)).cast("int")


def with_splits(
    entries: DataFrame,
    holdout_seasons: tuple[int, int] = HOLDOUT_SEASONS,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add the ``is_holdout`` and ``fold`` columns. ``fold`` is null for holdout rows."""
    in_holdout = is_holdout(holdout_seasons)
    return entries.withColumns(
        {"is_holdout": in_holdout, "fold": when(~in_holdout, race_fold(num_folds))}
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Return the non-holdout rows, which are used to fit pipeline stages."""
    return features.where(~col("is_holdout"))


def holdout_rows(features: DataFrame) -> DataFrame:
    """Return the holdout rows, which are used to evaluate the final model."""
    return features.where(col("is_holdout"))
