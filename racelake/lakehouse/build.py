"""Build the whole lakehouse from raw files, or open one for reading."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from racelake.concurrency import parallel_map
from racelake.lakehouse.bronze import (
    DEFAULT_RACE_GROUPS,
    read_archive_as_bronze,
    ingest,
    with_audit_columns,
)
from racelake.lakehouse.gold import publish_gold, build_star_schema
from racelake.lakehouse.layer import Layer, LazyLayer, register_views, row_counts
from racelake.lakehouse.quality import integrity_report
from racelake.lakehouse.silver import conform, publish_silver, with_seasons
from racelake.operators.joins import union_all
from racelake.session import overriding, resolve_settings
from racelake.sources.parquet import materialize, publish, read_with_schema_of
from racelake.sources.schemas import SOURCE_SCHEMAS
from racelake.sources.storage import exists

MOST_ROWS_GATHERED = 500_000

_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Each task sorts its rows by season before writing. Parquet input partitions of this size sort without spilling.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers of one racing dataset."""

    bronze: Layer
    silver: Layer
    gold: Layer


def build_lakehouse(
    spark: SparkSession,
    raw_dir: str,
    lakehouse_dir: str,
    race_groups: int = DEFAULT_RACE_GROUPS,
) -> DataFrame:
    """Run the raw CSV files through bronze, silver, the integrity checks and gold, and register the gold views.

    Each layer reads the previous layer's stored tables, so the CSV files are parsed once and every table
    has the same ``ingested_at``. Every write overwrites its table, so an interrupted run is safe to retry.

    Returns ``layer``, ``item_name`` and ``row_count`` for every table, and the failed row count of every check.
    """
    with overriding(spark, resolve_settings(spark, _ZSTD_COMPRESSION_CONF)):
        bronze = ingest(spark, raw_dir, f"{lakehouse_dir}/bronze", race_groups)
        bronze_counts = materialize(row_counts(bronze))
        large_tables = {
            table
            for table, row_count in bronze_counts.collect()
            if row_count > MOST_ROWS_GATHERED
        }
        with overriding(
            spark,
            resolve_settings(spark, _SMALL_PARTITION_CONF) if large_tables else {},
        ):
            silver = publish_silver(
                bronze, f"{lakehouse_dir}/silver", unshuffled=large_tables
            )
        checks = publish(integrity_report(silver), f"{lakehouse_dir}/checks")
        gold = publish_gold(silver, f"{lakehouse_dir}/gold")
    register_views(gold)
    counts = {
        "bronze": bronze_counts,
        "silver": row_counts(silver),
        "check": checks,
        "gold": row_counts(gold),
    }
    return union_all(
        df.select(lit(layer), "*").toDF("layer", "item_name", "row_count")
        for layer, df in counts.items()
    )


def open_lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """Open the layers written by ``build_lakehouse``, or derive the same layers lazily from an archive."""
    if _is_built(spark, folder):
        return _open_stored(spark, folder)
    return _derive_from_bronze(read_archive_as_bronze(spark, folder))


def silver_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Return the named silver tables of a lakehouse or archive, in the order requested."""
    silver = open_lakehouse(spark, folder).silver
    return [silver[name] for name in names]


def load_gold_tables(spark: SparkSession, folder: str) -> Layer:
    """Load the gold tables. For an archive, materialize them once so that queries do not recompute them."""
    gold = open_lakehouse(spark, folder).gold
    return (
        gold
        if _is_built(spark, folder)
        else parallel_map(spark, lambda table: materialize(gold[table]), gold)
    )


def _is_built(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/silver")


def _derive_from_bronze(bronze: Layer) -> Lakehouse:
    silver = conform(bronze)
    return Lakehouse(bronze, silver, build_star_schema(silver))


def _open_stored(spark: SparkSession, folder: str) -> Lakehouse:
    # Derive schemas from the declared ones, because an empty partitioned table has no file to infer a schema from.
    def create_empty_table(table: str) -> DataFrame:
        return with_audit_columns(
            spark.createDataFrame([], SOURCE_SCHEMAS[table]), table
        )

    def read_layer(name: str, templates: Layer) -> Layer:
        return LazyLayer(
            templates,
            lambda table: read_with_schema_of(
                templates[table], f"{folder}/{name}/{table}"
            ),
        )

    template = _derive_from_bronze(LazyLayer(SOURCE_SCHEMAS, create_empty_table))
    return Lakehouse(
        read_layer("bronze", template.bronze),
        read_layer("silver", with_seasons(template.silver)),
        read_layer("gold", template.gold),
    )
