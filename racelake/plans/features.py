"""Feature engineering, encoding and data splits for the Q3 and podium models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, unwrap_udt

from racelake.lakehouse.build import open_lakehouse, silver_tables
from racelake.lakehouse.quality import reconcile_points
from racelake.lakehouse.silver import with_required_race_columns, with_race_columns
from racelake.ml import features, history
from racelake.ml.encoding import fit_vocabulary, one_hot
from racelake.ml.models import Q3
from racelake.ml.splits import is_holdout, training_rows, with_splits
from racelake.sources.parquet import materialize, publish
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.sources.storage import create_work_folder


def rolling_q3_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each driver qualified in the top ten, and their top-ten rate over their previous five races."""
    entries = history.qualifying_entries(
        *silver_tables(spark, data_dir, "qualifying", "races")
    )
    return history.with_q3_rate(entries).select(
        *DRIVER_ENTRY_KEY, "in_q3", "prior_races", "q3_rate"
    )


def driver_points_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each driver's points per race and total over the previous three races from the standings."""
    return _points_form(spark, data_dir, "driver")


def constructor_points_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each constructor's points per race and total over the previous three races from the standings."""
    return _points_form(spark, data_dir, "constructor")


def points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's points per race across race results, constructor results and standings."""
    results, constructor_results = silver_tables(
        spark, data_dir, "results", "constructor_results"
    )
    return reconcile_points(
        results, constructor_results, constructor_points_form(spark, data_dir)
    )


def gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's gap to the race's fastest qualifying time, per session and overall."""
    return history.gap_to_pole(*silver_tables(spark, data_dir, "qualifying"))


def circuit_podium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's podium rate per circuit, using prior races only."""
    return history.circuit_podium_rate(
        *silver_tables(spark, data_dir, "results", "races")
    )


def pre_race_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's championship position before the race weekend for each result."""
    entries = history.with_standing_before(
        *silver_tables(spark, data_dir, "results", "driver_standings", "races")
    )
    return entries.select(
        "result_id", *DRIVER_ENTRY_KEY, "standing_round", "standing_before"
    )


def q3_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for predicting a top-ten qualifying position."""
    return features.q3_features(open_lakehouse(spark, data_dir).silver)


def podium_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for predicting a podium finish."""
    return features.podium_features(open_lakehouse(spark, data_dir).silver)


def season_holdout_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag results in holdout seasons, and assign the rest to cross-validation folds."""
    entries = with_required_race_columns(
        *silver_tables(spark, data_dir, "results", "races"), "season"
    )
    return with_splits(entries.select("result_id", "race_id", "season"))


def categorical_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each result's one-hot vector of constructor and circuit, and return its two non-zero indices.

    The vocabulary is fitted on the training seasons only.
    """
    categorical_cols = ["constructor_id", "circuit_id"]
    entries = with_race_columns(
        *silver_tables(spark, data_dir, "results", "races"), "season", "circuit_id"
    )
    entries = entries.where(isnotnull("season")).select(
        "result_id", "season", *categorical_cols
    )
    encoded_df = one_hot(
        entries,
        fit_vocabulary(entries.where(~is_holdout()), categorical_cols),
        categorical_cols,
    )
    target_dir = out_dir or create_work_folder(spark, "features")
    vectors = publish(
        encoded_df.select("result_id", "one_hot"), f"{target_dir}/one_hot"
    )
    vector = unwrap_udt("one_hot")
    return vectors.select(
        "result_id",
        vector["indices"][0].alias("constructor_slot"),
        vector["indices"][1].alias("circuit_slot"),
        vector["size"].alias("vector_size"),
    )


def q3_scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the Q3 model's scaled and imputed numeric features as vectors, and return them as columns."""
    features_df = materialize(q3_features(spark, data_dir))
    preprocessed_df = (
        Q3.numeric_preparation().fit(training_rows(features_df)).transform(features_df)
    )
    target_dir = out_dir or create_work_folder(spark, "features")
    vectors = publish(
        preprocessed_df.select(*DRIVER_ENTRY_KEY, "is_holdout", "features"),
        f"{target_dir}/q3_inputs",
    )
    feature_cols = {
        name: get("features", index)
        for index, name in enumerate(["season_scaled", *Q3.numeric])
    }
    return (
        vectors.withColumn("features", vector_to_array(col("features")))
        .withColumns(feature_cols)
        .drop("features")
    )


def _points_form(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return history.points_form(
        *silver_tables(spark, data_dir, f"{kind}_standings", "races"), f"{kind}_id"
    )
