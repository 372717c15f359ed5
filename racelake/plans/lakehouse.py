"""Lakehouse jobs for ingestion, cleaning, data quality checks and publishing."""

from pyspark.sql import DataFrame, SparkSession

from racelake.lakehouse import bronze, gold, quality, silver
from racelake.lakehouse.build import open_lakehouse, load_gold_tables
from racelake.lakehouse.layer import register_views, season_counts
from racelake.sources.archive import read_archived
from racelake.sources.csv_lines import validate_lines, parse_lines
from racelake.sources.storage import create_work_folder

RESULTS_BY_ERA_AND_SURFACE = """
SELECT team.era_classification, track.surface_type,
       count(*) AS entries,
       count_if(result.position_order = 1) AS wins,
       count(DISTINCT driver_id) AS driver_count,
       sum(coalesce(result.points, 0)) AS total_points
FROM fact_race_result AS result
JOIN dim_driver USING (driver_id)
JOIN dim_constructor AS team USING (constructor_id)
JOIN dim_circuit AS track USING (circuit_id)
GROUP BY team.era_classification, track.surface_type
"""


def csv_typed_scan(
    spark: SparkSession, data_dir: str, file_name: str = "sprint_results.csv"
) -> DataFrame:
    """Parse every data line of a dirty CSV file with its declared schema and add the audit columns."""
    return bronze.with_audit_columns(
        parse_lines(read_archived(spark, data_dir, "csv_lines"), file_name), file_name
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw file by validation status."""
    return validate_lines(read_archived(spark, data_dir, "csv_lines"))


def silver_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's season, round, circuit, name and date."""
    return _read_silver_table(spark, data_dir, "races")


def silver_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers with their full names."""
    return _read_silver_table(spark, data_dir, "drivers")


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results with missing-value flags, imputed finish positions and times in milliseconds."""
    return _read_silver_table(spark, data_dir, "results")


def silver_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying rows with missing-value flags, session times in milliseconds and each driver's best time."""
    return _read_silver_table(spark, data_dir, "qualifying")


def silver_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps with a non-null time, either recorded or parsed from the lap time string."""
    return _read_silver_table(spark, data_dir, "lap_times")


def silver_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pit stop with its season."""
    return _read_silver_table(spark, data_dir, "pit_stops")


def silver_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an archive as 14 silver tables, and count their stored rows by season."""
    bronze_tables = bronze.read_archive_as_bronze(spark, data_dir, disjoint=True)
    return season_counts(
        silver.publish_silver(
            bronze_tables, out_dir or create_work_folder(spark, "silver")
        )
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows with no matching race, driver, constructor or result."""
    return quality.integrity_report(open_lakehouse(spark, data_dir).silver)


def orphan_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the bronze rows that fail a referential integrity check and return an index of them."""
    rejected = quality.quarantine(
        open_lakehouse(spark, data_dir).bronze,
        out_dir or create_work_folder(spark, "quarantine"),
    )
    return quality.quarantine_index(rejected)


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that violate the fact table's grain of one row per driver and race."""
    return quality.repeated_keys(open_lakehouse(spark, data_dir).silver)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing positions and times per season, before and after cleaning."""
    return quality.missing_values(open_lakehouse(spark, data_dir).bronze)


def pit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pit stop count, total duration and mean duration per driver and race."""
    return gold.pit_summary(open_lakehouse(spark, data_dir).silver["pit_stops"])


def fact_race_result(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the gold fact table, partitioned by season, and return the stored table."""
    return _publish_gold(spark, data_dir, "fact_race_result", out_dir)


def dim_driver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the driver dimension and return the stored table."""
    return _publish_gold(spark, data_dir, "dim_driver", out_dir)


def dim_constructor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the constructor dimension and return the stored table."""
    return _publish_gold(spark, data_dir, "dim_constructor", out_dir)


def dim_circuit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the circuit dimension and return the stored table."""
    return _publish_gold(spark, data_dir, "dim_circuit", out_dir)


def gold_sql_views(
    spark: SparkSession, data_dir: str, sql: str = RESULTS_BY_ERA_AND_SURFACE
) -> DataFrame:
    """Register the four gold tables as views and run SQL on them: by default, results by team era and surface."""
    register_views(load_gold_tables(spark, data_dir))
    return spark.sql(sql)


def _read_silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a silver table without its audit columns, placing ``season`` after ``race_id`` if present."""
    df = silver.with_seasons(open_lakehouse(spark, data_dir).silver)[table]
    columns = df.drop("season", "ingested_at", "source_file").columns
    if "race_id" in columns:
        columns.insert(columns.index("race_id") + 1, "season")
    return df.selectExpr(columns)


def _publish_gold(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None
) -> DataFrame:
    return gold.publish_gold_table(
        open_lakehouse(spark, data_dir).silver,
        table,
        out_dir or create_work_folder(spark, "gold"),
    )
