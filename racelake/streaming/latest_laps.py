"""Each driver's latest lap, maintained by incremental upserts whose cost is proportional to the changed rows."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct

from racelake.concurrency import run_concurrently
from racelake.operators.joins import skew_join
from racelake.session import cached
from racelake.sources.parquet import overwrite_partitions
from racelake.sources.schemas import DRIVER_ENTRY_KEY
from racelake.sources.storage import (
    delete_folder,
    exists,
    make_folder,
    move,
    list_partition_values,
    read_json,
    write_json,
)
from racelake.streaming.change_log import BATCH_ID_COLUMN, latest
from racelake.streaming.job import StreamingJob, checkpointed_writer

ARRIVAL_COLUMN = "arrival"


def get_latest_laps(events: DataFrame) -> DataFrame:
    """Return each car's highest lap and its ``rows_seen`` count. For a resent lap, the latest slice takes precedence."""
    latest_lap = F.max(struct("lap", "slice_no", "lap_ms", "lap_position")).alias(
        "last"
    )
    return (
        events.groupBy(*DRIVER_ENTRY_KEY)
        .agg(latest_lap, count("*").alias("rows_seen"))
        .select(*DRIVER_ENTRY_KEY, "last.*", "rows_seen")
    )


@dataclass(frozen=True)
class _Contents:
    """A partition manifest: its active batch ids, total row count and last known number of distinct keys."""

    batches: list[int] = field(default_factory=list)
    rows: int = 0
    entries: int = 0

    def patched(self, batch_id: int, rows: int) -> "_Contents":
        return _Contents(
            [*self.batches, batch_id], self.rows + rows, max(self.entries, rows)
        )

    def is_half_superseded(self) -> bool:
        return self.rows >= 2 * self.entries


class RaceDriverTable:
    """A merge-on-read table stored in ``<folder>/board``, with one current row per race and driver.

    Race ids are not chronological, so each race is partitioned by the micro-batch in which it first arrived. The
    ``races`` table stores that mapping. Late events keep updating a few cars across many recent races, so a batch
    appends only its own rows to a partition and compacts it once half its rows are superseded. Compaction drops at
    least one row for each row it copies, which limits write amplification to twice the number of changed rows.
    """

    def __init__(self, folder: str, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._shape = template_df
        self._board = f"{folder}/board"
        self._races = f"{folder}/races"
        self._own_folders: set[str] = set()
        make_folder(self._spark, self._races)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch that has one row per race and driver.

        A partition's new files become visible only once their manifest is committed. A batch that is retried after a
        failure completes the uncommitted partitions and skips the others.
        """
        with cached(self._with_arrival(updates_df, batch_id)) as batch_df:
            row_counts = dict(batch_df.groupBy(ARRIVAL_COLUMN).count().collect())
            manifests = {arrival: self._contents(arrival) for arrival in row_counts}
            before = {
                arrival: manifest
                for arrival, manifest in manifests.items()
                if max(manifest.batches, default=-1) < batch_id
            }
            after = {
                arrival: manifest.patched(batch_id, row_counts[arrival])
                for arrival, manifest in before.items()
            }

            def get_partitions_to_compact() -> dict[int, _Contents]:
                return {
                    arrival: before[arrival]
                    for arrival, manifest in after.items()
                    if manifest.is_half_superseded()
                }

            if get_partitions_to_compact():
                # Inserts supersede nothing, so recount the distinct keys to tell inserts from updates.
                for arrival, key_count in (
                    self._merged(get_partitions_to_compact(), batch_df)
                    .groupBy(ARRIVAL_COLUMN)
                    .count()
                    .collect()
                ):
                    after[arrival] = replace(after[arrival], entries=key_count)
            to_compact = get_partitions_to_compact()
            self._write(batch_df, before, to_compact, batch_id)
        after |= {
            arrival: _Contents().patched(batch_id, after[arrival].entries)
            for arrival in to_compact
        }
        for arrival, manifest in after.items():
            self._commit(arrival, before[arrival], manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot. Only partitions appended to since their last compaction need merging."""
        partitions = {
            arrival: self._contents(arrival)
            for arrival in list_partition_values(self._spark, self._board)
        }
        uncompacted = {
            arrival: manifest
            for arrival, manifest in partitions.items()
            if len(manifest.batches) > 1
        }
        compacted_df = self._versions(
            {
                arrival: partitions[arrival]
                for arrival in partitions.keys() - uncompacted.keys()
            }
        )
        return compacted_df.unionByName(self._merged(uncompacted)).select(
            self._shape.columns
        )

    def _with_arrival(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        # Wrap the join key in an array to make the join null-safe.
        known_races = updates_df.sparkSession.read.schema(
            f"race_id bigint, {ARRIVAL_COLUMN} bigint"
        ).parquet(self._races)
        known_races = known_races.where(col(ARRIVAL_COLUMN) < batch_id).select(
            array("race_id").alias("race"), ARRIVAL_COLUMN
        )
        joined_df = skew_join(
            updates_df.withColumn("race", array("race_id")), known_races, "race", "left"
        ).drop("race")
        current_batch_id = lit(batch_id).cast("long")
        return joined_df.withColumns(
            {
                ARRIVAL_COLUMN: coalesce(ARRIVAL_COLUMN, current_batch_id),
                BATCH_ID_COLUMN: current_batch_id,
            }
        )

    def _write(
        self,
        batch_df: DataFrame,
        to_update: Mapping[int, _Contents],
        to_compact: Mapping[int, _Contents],
        batch_id: int,
    ) -> None:
        rows = batch_df.where(
            col(ARRIVAL_COLUMN).isin(list(to_update.keys() - to_compact.keys()))
        )
        if to_compact:
            rows = rows.unionByName(
                self._merged(to_compact, batch_df).withColumn(
                    BATCH_ID_COLUMN, lit(batch_id)
                )
            )
        writes = (
            [
                lambda: overwrite_partitions(
                    rows, self._board, [ARRIVAL_COLUMN, BATCH_ID_COLUMN]
                )
            ]
            if to_update
            else []
        )
        if batch_id in to_update:
            new_races = (
                batch_df.where(col(ARRIVAL_COLUMN) == batch_id)
                .select("race_id")
                .distinct()
            )
            writes.append(
                lambda: new_races.write.parquet(
                    f"{self._races}/{ARRIVAL_COLUMN}={batch_id}", "overwrite"
                )
            )
        run_concurrently(batch_df.sparkSession, *writes)

    def _commit(self, number: int, before: _Contents, after: _Contents) -> None:
        folder = self._folder(number, after.batches[-1])
        write_json(self._spark, f"{folder}/_unfinished.json", asdict(after))
        move(self._spark, f"{folder}/_unfinished.json", f"{folder}/_contents.json")
        superseded = {
            self._folder(number, batch_id)
            for batch_id in set(before.batches) - set(after.batches)
        }
        for stale_folder in superseded & self._own_folders:
            delete_folder(self._spark, stale_folder)
        self._own_folders = self._own_folders - superseded | {folder}

    def _contents(self, number: int) -> _Contents:
        for batch_id in reversed(
            list_partition_values(
                self._spark, f"{self._board}/{ARRIVAL_COLUMN}={number}"
            )
        ):
            if exists(
                self._spark,
                manifest_path := f"{self._folder(number, batch_id)}/_contents.json",
            ):
                return _Contents(**read_json(self._spark, manifest_path))
        return _Contents()

    def _versions(self, partitions: Mapping[int, _Contents]) -> DataFrame:
        folders = [
            self._folder(arrival, batch_id)
            for arrival, manifest in partitions.items()
            for batch_id in manifest.batches
        ]
        reader = self._spark.read.schema(
            f"{self._shape.schema.toDDL()}, {ARRIVAL_COLUMN} bigint, {BATCH_ID_COLUMN} bigint"
        )
        return (reader.option("basePath", self._board) if folders else reader).parquet(
            *folders
        )

    def _merged(
        self, partitions: Mapping[int, _Contents], batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the given partitions, across stored rows and the optional incoming batch."""
        versions = self._versions(partitions)
        if batch_df is not None:
            versions = batch_df.where(
                col(ARRIVAL_COLUMN).isin(list(partitions))
            ).unionByName(versions)
        agg_exprs = (
            latest(column).alias(column)
            for column in versions.drop(ARRIVAL_COLUMN, *DRIVER_ENTRY_KEY).columns
        )
        return versions.groupBy(ARRIVAL_COLUMN, *DRIVER_ENTRY_KEY).agg(*agg_exprs)

    def _folder(self, number: int, batch_id: int) -> str:
        return f"{self._board}/{ARRIVAL_COLUMN}={number}/{BATCH_ID_COLUMN}={batch_id}"


def latest_laps_job(events: DataFrame, folder: str) -> StreamingJob:
    """Upsert each micro-batch's changed ``get_latest_laps`` rows into a ``RaceDriverTable``."""
    latest_laps = get_latest_laps(events)
    table = RaceDriverTable(folder, latest_laps)
    return StreamingJob(
        checkpointed_writer(latest_laps, folder)
        .outputMode("update")
        .foreachBatch(table.upsert),
        table.read,
    )
