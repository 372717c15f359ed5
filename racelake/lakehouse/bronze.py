"""Bronze layer: the source files as typed Parquet tables, row for row, with ingestion audit columns."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from racelake.concurrency import parallel_map
from racelake.lakehouse.layer import Layer, LazyLayer, fill_missing_table_counts
from racelake.operators.joins import union_all
from racelake.sources.archive import read_source
from racelake.sources.parquet import publish
from racelake.sources.raw_folder import open_raw_folder
from racelake.sources.schemas import SOURCE_SCHEMAS, column_types

RACE_GROUP = "race_group"
DEFAULT_RACE_GROUPS = 8


def with_audit_columns(
    df: DataFrame, source_file: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add ``ingested_at`` and ``source_file``. The timestamp is a literal, so it is stable across Spark actions."""
    return df.withColumns(
        {
            "ingested_at": lit(ingested_at or datetime.now(UTC)),
            "source_file": lit(source_file),
        }
    )


def race_group(num_groups: int) -> Column:
    """Assign each race to one of a fixed number of partitions. One per race would create millions of small files."""
    return pmod("race_id", lit(num_groups))


def read_raw(spark: SparkSession, raw_dir: str, *, complete: bool = True) -> Layer:
    """Read the raw CSV files and add audit columns. ``complete`` requires all 14; otherwise missing ones are skipped."""
    files = open_raw_folder(spark, raw_dir, complete=complete)
    ingested_at = datetime.now(UTC)
    return LazyLayer(
        files,
        lambda table: with_audit_columns(
            files[table].read(spark), files[table].name, ingested_at
        ),
    )


def publish_bronze_table(
    df: DataFrame, path: str, race_groups: int = DEFAULT_RACE_GROUPS
) -> DataFrame:
    """Overwrite a table. Races and seasons are partitioned by season, other tables with ``race_id`` by ``race_group``."""
    if "season" in df.columns:
        return publish(df, path, ["season"])
    if "race_id" in df.columns:
        with_race_group = df.withColumn(RACE_GROUP, race_group(race_groups))
        return publish(with_race_group, path, [RACE_GROUP], rebalance=False).drop(
            RACE_GROUP
        )
    return publish(df, path)


def ingest(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    race_groups: int = DEFAULT_RACE_GROUPS,
) -> Layer:
    """Load the 14 CSV files in ``raw_dir``, overwriting the tables in ``bronze_dir``."""
    raw = read_raw(spark, raw_dir)
    return parallel_map(
        spark,
        lambda table: publish_bronze_table(
            raw[table], f"{bronze_dir}/{table}", race_groups
        ),
        raw,
    )


def read_archive_as_bronze(
    spark: SparkSession, archive_dir: str, *, disjoint: bool = False
) -> Layer:
    """Lazily read bronze tables directly from an archive, which is already typed Parquet; see ``read_source``."""
    ingested_at = datetime.now(UTC)

    def read_table(table: str) -> DataFrame:
        return with_audit_columns(
            read_source(spark, archive_dir, table, disjoint=disjoint),
            f"{table}.csv",
            ingested_at,
        )

    return LazyLayer(SOURCE_SCHEMAS, read_table)


def build_load_report(bronze: Layer) -> DataFrame:
    """Report each table's ``source_file``, ``row_count`` and the number of ``null_cells`` in its source columns."""

    def count_nulls_per_row(table: str) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in column_types(SOURCE_SCHEMAS[table])
        )
        return bronze[table].selectExpr(
            f"'{table}' AS table_name", "source_file", f"{null_count_expr} AS nulls"
        )

    table_stats = (
        union_all(map(count_nulls_per_row, bronze))
        .groupBy("table_name", "source_file")
        .agg(count("*").alias("row_count"), F.sum("nulls").alias("null_cells"))
    )
    source_file = expr("coalesce(source_file, table_name || '.csv')")
    return fill_missing_table_counts(table_stats, bronze).withColumn(
        "source_file", source_file
    )
