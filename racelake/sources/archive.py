"""Readers for an archive: a directory with one ``<table>.parquet`` per table in ``ARCHIVE_SCHEMAS``."""

from pyspark.sql import DataFrame, SparkSession

from racelake.sources.csv_lines import parse_lines
from racelake.sources.schemas import ARCHIVE_SCHEMAS


def read_archived(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one archive table without transforming it."""
    return spark.read.schema(ARCHIVE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_source(
    spark: SparkSession, data_dir: str, table: str, *, disjoint: bool = False
) -> DataFrame:
    """Read one of the 14 source tables with the schema of its CSV file.

    The archive stores driver and constructor standings in one table, and three of the sources as unparsed lines.
    A row with both a driver ID and a constructor ID appears in both standings tables. With ``disjoint``
    it appears only in the driver standings, so that copying the archive does not duplicate it.
    """
    if table == "driver_standings":
        return (
            read_archived(spark, data_dir, "standings")
            .where("driver_id IS NOT NULL")
            .drop("constructor_id")
        )
    if table == "constructor_standings":
        predicate = (
            "driver_id IS NULL"
            if disjoint
            else "driver_id IS NULL OR constructor_id IS NOT NULL"
        )
        return (
            read_archived(spark, data_dir, "standings")
            .where(predicate)
            .drop("driver_id")
        )
    if table == "lap_times":
        return read_archived(spark, data_dir, table).drop("lap_timestamp", "slice_no")
    if table in ARCHIVE_SCHEMAS:
        return read_archived(spark, data_dir, table)
    return parse_lines(read_archived(spark, data_dir, "csv_lines"), f"{table}.csv")
