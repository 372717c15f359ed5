"""Incrementally load a batch (a delivery) of new and late-arriving rows into a stored lakehouse.

A batch is first staged in full under ``_deliveries``, with the same layout as its target tables, and a manifest of
the affected seasons marks staging as complete. Every later step is idempotent: staged files are moved into their
tables, and the affected parts of gold are rebuilt from silver. A batch is therefore applied exactly once, even if
it is resent or a run fails at any point. Only one refresh of a lakehouse may run at a time.
"""

import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from racelake.concurrency import parallel_map, run_concurrently
from racelake.lakehouse.bronze import DEFAULT_RACE_GROUPS, publish_bronze_table
from racelake.lakehouse.build import open_lakehouse
from racelake.lakehouse.gold import fact_race_result, publish_gold_table
from racelake.lakehouse.layer import Layer, LazyLayer
from racelake.lakehouse.quality import checks_reading, integrity_report
from racelake.lakehouse.silver import (
    conform,
    publish_by_season,
    overwrite_season_partitions,
    with_race_columns,
)
from racelake.operators.joins import semi_join, skew_join, union_all
from racelake.sources.parquet import publish
from racelake.sources.schemas import SOURCE_SCHEMAS
from racelake.sources.storage import (
    exists,
    list_names,
    make_folder,
    move,
    read_json,
    write_json,
)

# The silver tables that each gold table is derived from.
GOLD_SOURCES = {
    "fact_race_result": "results races statuses qualifying pit_stops driver_standings constructor_standings".split(),
    "dim_driver": ["drivers", "results", "races"],
    "dim_constructor": ["constructors", "results", "races"],
    "dim_circuit": ["circuits"],
}

_FACT_TABLE = "fact_race_result"
_NULL_SEASON_PARTITION = "season=__HIVE_DEFAULT_PARTITION__"
_TABLES_WITH_RACE_ID = [
    table
    for table in SOURCE_SCHEMAS.keys() - {"races"}
    if "race_id" in SOURCE_SCHEMAS[table]
]


@dataclass(frozen=True)
class RefreshScope:
    """The silver ``tables`` and fact table ``seasons`` affected by a batch; ``None`` is the null-season partition.

    ``redated`` lists the tables in which existing rows have their null season backfilled.
    """

    tables: list[str]
    redated: list[str]
    seasons: list[int | None]


def refresh_lakehouse(
    spark: SparkSession,
    folder: str,
    delivery: Layer,
    name: str,
    race_groups: int = DEFAULT_RACE_GROUPS,
) -> RefreshScope:
    """Append a batch of bronze rows for any of the source tables to the lakehouse, and refresh its gold tables.

    Loads are append-only. Existing rows whose race arrives in this batch move to that race's season partition. All
    other fact table partitions are untouched. Reapplying a ``name`` is a no-op, and any batch that an earlier run
    staged but did not commit is committed first. The stored integrity report is recomputed if the batch changes a
    table that it checks, since late-arriving parents can resolve orphans and new rows can introduce them.
    """
    if not exists(spark, f"{folder}/silver"):
        raise FileNotFoundError(f"{folder} holds no lakehouse to refresh.")
    if not re.fullmatch(r"[0-9A-Za-z][\w.-]*", name):
        raise ValueError(
            f"{name!r} cannot name a delivery. Start with a letter or digit, and use no path."
        )
    for previous_batch in list_names(spark, f"{folder}/_deliveries"):
        _commit_staged_batch(spark, folder, f"{folder}/_deliveries/{previous_batch}")
    staging = f"{folder}/_deliveries/{name}"
    if not exists(spark, f"{staging}/applied.json"):
        write_json(
            spark,
            f"{staging}/unfinished.json",
            asdict(_stage_batch(spark, folder, delivery, staging, race_groups)),
        )
        move(spark, f"{staging}/unfinished.json", f"{staging}/staged.json")
        _commit_staged_batch(spark, folder, staging)
    return RefreshScope(**read_json(spark, f"{staging}/applied.json"))


def _stage_batch(
    spark: SparkSession, folder: str, delivery: Layer, staging: str, race_groups: int
) -> RefreshScope:
    """Stage each table's new and backfilled rows. Rows whose season stays null after a backfill go under ``undated``."""
    existing = open_lakehouse(spark, folder).silver
    incoming = conform(delivery)
    races = union_all(
        layer["races"] for layer in (existing, incoming) if "races" in layer
    )

    def split_null_season_rows(table: str) -> DataFrame | None:
        null_season_rows = existing[table].where("season IS NULL").drop("season")
        new_race_ids = incoming["races"].where("season IS NOT NULL").select("race_id")
        matched_rows = semi_join(null_season_rows, new_race_ids, ["race_id"])
        if matched_rows.isEmpty():
            return None
        publish(
            skew_join(null_season_rows, new_race_ids, "race_id", "left_anti"),
            f"{staging}/undated/{table}",
        )
        return matched_rows

    null_season_tables = (
        table
        for table in _TABLES_WITH_RACE_ID
        if exists(spark, f"{folder}/silver/{table}/{_NULL_SEASON_PARTITION}")
    )
    matches_by_table = (
        parallel_map(spark, split_null_season_rows, null_season_tables)
        if "races" in incoming
        else {}
    )
    backfills = {table: df for table, df in matches_by_table.items() if df is not None}

    def stage_table(table: str) -> DataFrame:
        if table in delivery and exists(spark, f"{folder}/bronze"):
            publish_bronze_table(
                delivery[table], f"{staging}/bronze/{table}", race_groups
            )
        df = union_all(
            layer[table] for layer in (incoming, backfills) if table in layer
        )
        df = (
            with_race_columns(df, races, "season")
            if table in _TABLES_WITH_RACE_ID
            else df
        )
        return publish_by_season(df, f"{staging}/silver/{table}")

    staged = parallel_map(spark, stage_table, sorted({*incoming, *backfills}))
    season_dfs = [
        (
            semi_join(existing["results"], df, ["status_id"])
            if table == "statuses"
            else df
        ).select("season")
        for table, df in staged.items()
        if table in GOLD_SOURCES[_FACT_TABLE]
    ]
    seasons = (
        {season for (season,) in union_all(season_dfs).distinct().collect()}
        if season_dfs
        else set()
    )
    if backfills.keys() & GOLD_SOURCES[_FACT_TABLE]:
        seasons.add(None)
    return RefreshScope(
        list(staged),
        sorted(backfills),
        sorted(seasons, key=lambda season: (season is not None, season)),
    )


def _commit_staged_batch(spark: SparkSession, folder: str, staging: str) -> None:
    if not exists(spark, f"{staging}/staged.json"):
        return
    scope = RefreshScope(**read_json(spark, f"{staging}/staged.json"))

    def commit_table(table: str) -> None:
        # Overwrite first and only once, since staged files may be moved into the same partition.
        remaining_path = f"{staging}/undated/{table}"
        if table in scope.redated and not exists(spark, f"{remaining_path}/_in_place"):
            publish(
                spark.read.parquet(remaining_path),
                f"{folder}/silver/{table}/{_NULL_SEASON_PARTITION}",
            )
            make_folder(spark, f"{remaining_path}/_in_place")
        for layer in ("bronze", "silver"):
            _move_files(
                spark, f"{staging}/{layer}/{table}", f"{folder}/{layer}/{table}"
            )

    parallel_map(spark, commit_table, scope.tables)
    silver = open_lakehouse(spark, folder).silver

    def rebuild_gold_table(table: str) -> None:
        if table != _FACT_TABLE:
            publish_gold_table(silver, table, f"{folder}/gold")
        elif scope.seasons:
            _rebuild_seasons(silver, scope.seasons, f"{folder}/gold/{_FACT_TABLE}")

    def refresh_integrity_report() -> None:
        if checks_reading(scope.tables):
            publish(integrity_report(silver), f"{folder}/checks")

    stale_tables = [
        table for table, sources in GOLD_SOURCES.items() if {*sources} & {*scope.tables}
    ]
    run_concurrently(
        spark,
        refresh_integrity_report,
        lambda: parallel_map(spark, rebuild_gold_table, stale_tables),
    )
    move(spark, f"{staging}/staged.json", f"{staging}/applied.json")


def _move_files(spark: SparkSession, staged: str, table: str) -> None:
    """Move staged files into a table. Each atomic rename removes its file from staging, so retries add no duplicates."""
    for name in list_names(spark, staged):
        make_folder(spark, table)
        (_move_files if "=" in name else move)(
            spark, f"{staged}/{name}", f"{table}/{name}"
        )


def _rebuild_seasons(silver: Layer, seasons: list[int | None], path: str) -> None:
    """Rebuild the given fact partitions. A race's rows all share a season, so each needs only that season of silver."""
    is_affected = col("season").isin(seasons) | isnull("season") & (None in seasons)

    def filter_affected_seasons(table: str) -> DataFrame:
        return (
            silver[table].where(is_affected)
            if "season" in silver[table].columns
            else silver[table]
        )

    fact = fact_race_result(LazyLayer(silver, filter_affected_seasons))
    if None in seasons:
        # Truncate first: only this partition can lose rows, and the partition overwrite would skip it if none remained.
        publish(fact.drop("season").limit(0), f"{path}/{_NULL_SEASON_PARTITION}")
    overwrite_season_partitions(fact, path)


def gold_totals(gold: Layer) -> DataFrame:
    """Return ``row_count`` and ``count_total`` per ``table_name`` and ``season``, to compare before and after a refresh.

    The total sums pit stops for the fact table and races for a dimension. Dimension rows are grouped by first season.
    """
    columns_by_table = {
        _FACT_TABLE: ("season", "pit_stop_count"),
        "dim_driver": ("career_start_year", "race_count"),
        "dim_constructor": ("first_season", "race_count"),
    }
    combined = union_all(
        gold[table].select(lit(table), *columns).toDF("table_name", "season", "counted")
        for table, columns in columns_by_table.items()
    )
    total = coalesce(F.sum("counted"), lit(0))
    return combined.groupBy("table_name", "season").agg(
        count("*").alias("row_count"), total.alias("count_total")
    )
