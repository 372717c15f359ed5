"""Forecasts for upcoming races.

Entry lists for upcoming races are read from ``results``. All other outcome data for those races is excluded from
the features, so forecasting from a past round is a backtest without data leakage.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, min_by

from racelake.functions.nulls import all_not_null
from racelake.lakehouse.layer import Layer, LazyLayer
from racelake.ml import features
from racelake.ml.models import Problem, score
from racelake.operators.joins import skew_join
from racelake.sources.schemas import DRIVER_ENTRY_KEY

_STANDINGS_TABLES = ("driver_standings", "constructor_standings")


@dataclass(frozen=True)
class RestOfSeason:
    """The remaining races of a season, starting at ``first_round``."""

    season: int
    first_round: int

    def q3_features(self, silver: Layer) -> DataFrame:
        """Build qualifying features from data available before these weekends, with an unlabelled row per driver entry."""
        first_constructor = min_by("constructor_id", "result_id").alias(
            "constructor_id"
        )
        entries = (
            self._entries(silver).groupBy(*DRIVER_ENTRY_KEY).agg(first_constructor)
        )
        return features.q3_features(
            self._hidden_in(silver, "qualifying", *_STANDINGS_TABLES), upcoming=entries
        )

    def podium_features(self, silver: Layer) -> DataFrame:
        """Build podium features as of the end of qualifying for these races, with an unlabelled row per car."""
        grids = self._entries(silver).select(
            "result_id", *DRIVER_ENTRY_KEY, "constructor_id", "grid"
        )
        return features.podium_features(
            self._hidden_in(silver, "results", "pit_stops", *_STANDINGS_TABLES),
            upcoming=grids,
        )

    def _races(self, silver: Layer) -> DataFrame:
        is_upcoming = (col("season") == self.season) & (
            col("race_round") >= self.first_round
        )
        return silver["races"].where(is_upcoming).select("race_id")

    def _entries(self, silver: Layer) -> DataFrame:
        return skew_join(
            silver["results"].where(all_not_null("driver_id")),
            self._races(silver),
            "race_id",
            "left_semi",
        )

    def _hidden_in(self, silver: Layer, *tables: str) -> Layer:
        def load_table(table: str) -> DataFrame:
            df = silver[table]
            return (
                skew_join(df, self._races(silver), "race_id", "left_anti")
                if table in tables
                else df
            )

        return LazyLayer(silver, load_table)


def score_unlabelled(
    problem: Problem, model_dir: str, features_df: DataFrame
) -> DataFrame:
    """Load a saved model and score the unlabelled rows of a feature table without refitting."""
    return score(
        PipelineModel.load(model_dir),
        features_df.where(isnull(problem.label)).drop(problem.label),
    )
