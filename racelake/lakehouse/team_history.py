"""A type 2 slowly changing dimension (SCD2) that tracks each driver's team over time.

A version is a maximal run of a driver's consecutive race days with one team. Each load reads only the stored table
and the new results, and atomically writes a full snapshot as the next ``load=<n>`` partition.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, max_by, when

from racelake.functions.nulls import all_not_null
from racelake.lakehouse.gold import VALID_UNTIL
from racelake.lakehouse.silver import with_required_race_columns
from racelake.sources.storage import move, list_partition_values

SCHEMA = (
    "driver_id bigint, version_no int, constructor_id bigint, race_days bigint, effective_start_date date,"
    " effective_end_date date, is_current boolean, last_race_date date"
)


def read_team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot, or return an empty table if nothing has been loaded yet."""
    latest_paths = (
        f"{folder}/load={load_id}"
        for load_id in list_partition_values(spark, folder)[-1:]
    )
    return spark.read.schema(SCHEMA).parquet(*latest_paths)


def update_team_history(results: DataFrame, races: DataFrame, folder: str) -> DataFrame:
    """Merge results into the history by extending, closing and inserting versions, and return the stored table.

    A driver's team on a date comes from their highest ``result_id``. Dates on or before a driver's last stored date
    are ignored, so loads are idempotent. To correct an earlier date, run a full reload into a new folder.
    """
    spark = results.sparkSession
    existing = read_team_history(spark, folder)
    updated = existing.where(~col("is_current")).unionByName(
        _build_scd2_versions(existing.where("is_current"), results, races)
    )
    staging_dir = f"{folder}/_{uuid.uuid4().hex}"
    updated.write.parquet(staging_dir)
    move(
        spark,
        staging_dir,
        f"{folder}/load={max(list_partition_values(spark, folder), default=0) + 1}",
    )
    return read_team_history(spark, folder)


def get_teams_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the version in effect for each driver on ``as_of_date``."""
    return history.where(
        lit(as_of_date).between(col("effective_start_date"), col("effective_end_date"))
    )


def _build_scd2_versions(
    current_versions: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Build each driver's versions from the current one onward, treating it as a single multi-day span."""
    daily_teams = (
        with_required_race_columns(
            results.where(all_not_null("driver_id", "constructor_id")),
            races,
            "race_date",
        )
        .groupBy("driver_id", col("race_date").alias("last_race_date"))
        .agg(max_by("constructor_id", "result_id").alias("constructor_id"))
        .withColumns(
            {"effective_start_date": col("last_race_date"), "race_days": lit(1)}
        )
    )
    # Each window partition holds at most one row per date.
    driver_window = Window.partitionBy("driver_id")
    ordered_window = driver_window.orderBy("effective_start_date")
    high_watermark = F.max(when(col("is_current"), col("last_race_date"))).over(
        driver_window
    )
    is_current_or_new = coalesce(
        "is_current", col("last_race_date") > high_watermark, lit(True)
    )
    spans = (
        current_versions.unionByName(daily_teams, allowMissingColumns=True)
        .withColumn("counts", is_current_or_new)
        .where("counts")
    )
    team_changed = ~col("constructor_id").eqNullSafe(
        lag("constructor_id").over(ordered_window)
    )
    next_start = lead("effective_start_date").over(ordered_window)
    return (
        spans.withColumn("step", coalesce("version_no", team_changed.cast("int")))
        .withColumn("version_no", F.sum("step").over(ordered_window).cast("int"))
        .groupBy("driver_id", "version_no", "constructor_id")
        .agg(
            F.sum("race_days").alias("race_days"),
            F.min("effective_start_date").alias("effective_start_date"),
            F.max("last_race_date").alias("last_race_date"),
        )
        .withColumn(
            "effective_end_date",
            coalesce(next_start - 1, lit(VALID_UNTIL.isoformat()).cast("date")),
        )
        .withColumn("is_current", isnull(next_start))
    )
