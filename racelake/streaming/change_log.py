"""Parquet tables that a streaming job writes one micro-batch at a time.

Each micro-batch overwrites its own ``batch_id=<n>`` partition, so writes are idempotent when a batch is
retried after a failure.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    expr,
    lit,
    max_by,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from racelake.operators.joins import skew_join
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import (
    delete_folder,
    exists,
    make_folder,
    list_partition_values,
)

BATCH_ID_COLUMN = "batch_id"
RACE_RANGE_COLUMN = "race_range"
RANGE_BITS = 8
TRIGGERS_PER_SNAPSHOT = 20
MOST_LISTED_RACES = 1_000
BACKFILL_ROWS_PER_TRIGGER = 500_000

type Transform = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A Parquet table with the schema of ``template_df``, partitioned by micro-batch ID."""

    def __init__(self, path: str, template_df: DataFrame):
        self.path = path
        self._spark = template_df.sparkSession
        self._schema = StructType(
            [*template_df.schema, StructField(BATCH_ID_COLUMN, LongType())]
        )
        make_folder(self._spark, path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        rows.write.parquet(self._partition(batch_id), "overwrite")

    def has(self, batch_id: int) -> bool:
        """Return whether a partition exists for ``batch_id``."""
        return exists(self._spark, self._partition(batch_id))

    def next_batch(self) -> int:
        """Return the ID following the last written batch, or 0 if there is none."""
        return max(list_partition_values(self._spark, self.path), default=-1) + 1

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        paths = [self.path] if batch_ids is None else map(self._partition, batch_ids)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"


def latest(column: str) -> Column:
    """Return an aggregate expression for a column's value in the latest version of a row."""
    return max_by(column, BATCH_ID_COLUMN)


def race_range() -> Column:
    """Return a row's range ID. Each range spans a fixed 256 race IDs, so the number of ranges grows with the data."""
    return shiftright(coalesce("race_id", lit(0)), RANGE_BITS)


@dataclass(frozen=True)
class Scope:
    """A subset of a keyed table: race ``ranges`` for partition pruning, if known, and the row filter ``pick``."""

    ranges: Collection[int] | None = None
    pick: Transform = lambda rows: rows

    @classmethod
    def of_ranges(cls, ranges: Collection[int]) -> "Scope":
        """Create a scope covering all rows in the given race ranges."""
        return cls(ranges, lambda rows: rows.where(race_range().isin(list(ranges))))

    @classmethod
    def of_races(cls, batch: DataFrame) -> "Scope":
        """Create a scope covering the races present in a micro-batch.

        Live batches have few races, so an IN predicate is pushed down to Parquet. Backfills use a semi join against a
        materialized table of race IDs, whose known small size lets Spark filter the history without shuffling it.
        """
        races = batch.select("race_id").distinct()
        race_ids = [race_id for (race_id,) in races.take(MOST_LISTED_RACES + 1)]
        if not race_ids or len(race_ids) > MOST_LISTED_RACES:
            races = materialize(races) if race_ids else races.limit(0)
            return cls(
                collect_race_ranges(races),
                lambda rows: skew_join(rows, races, "race_id", "left_semi"),
            )
        race_filter = expr(f"race_id IN ({', '.join(map(str, race_ids))})")
        return cls(
            {race_id >> RANGE_BITS for race_id in race_ids},
            lambda rows: rows.where(race_filter),
        )


FULL_SCOPE = Scope()


def collect_race_ranges(rows: DataFrame) -> set[int]:
    """Collect the distinct race range IDs in ``rows``."""
    return {range_id for (range_id,) in rows.select(race_range()).distinct().collect()}


class ChangeLog:
    """A keyed table with upserts, which Spark's append-only file sink lacks. ``changes`` holds each batch's changes.

    Row versions are combined column by column with ``merge``. Modified race ranges are periodically written in full
    under ``snapshots``, so a batch reads a bounded number of change sets plus one snapshot for each of its ranges,
    regardless of how long the stream has run. A run deletes only the superseded snapshots that it wrote itself.

    Snapshots are deferred during a backfill, as they would only copy its large files of mostly new rows.
    """

    def __init__(
        self,
        folder: str,
        template_df: DataFrame,
        keys: Sequence[str],
        merge: Callable[[str], Column] = latest,
    ):
        self.changes = BatchTable(f"{folder}/changes", template_df)
        self._snapshots = _SnapshotStore(f"{folder}/snapshots", template_df)
        self._columns = template_df.columns
        self._keys = list(keys)
        self._values = [column for column in template_df.columns if column not in keys]
        self._merged = [merge(column).alias(column) for column in self._values]

    def write(self, changed_rows: DataFrame, batch_id: int) -> None:
        """Write a batch's inserted and updated rows. Must be called for every batch, even an empty one."""
        self.changes.write(changed_rows, batch_id)
        self._snapshots.discard_superseded(_last_complete_batch_id(batch_id))
        if (batch_id + 1) % TRIGGERS_PER_SNAPSHOT == 0 and not self._is_backfill(
            batch_id
        ):
            changed_ranges = collect_race_ranges(
                self.changes.read(
                    range(self._snapshots.latest(batch_id - 1) + 1, batch_id + 1)
                )
            )
            self._snapshots.write(
                self.current(batch_id + 1, Scope.of_ranges(changed_ranges)), batch_id
            )

    def current(
        self, before: int | None = None, scope: Scope = FULL_SCOPE
    ) -> DataFrame:
        """Return the current state of the rows in ``scope``, or their state prior to batch ID ``before``."""
        return self._merge(scope.pick(self._versions(before, scope.ranges)))

    def result(self) -> DataFrame:
        """Return all current rows, assuming unique keys per batch. Only races spanning multiple batches are shuffled."""
        versions = self._versions().withColumn("_race", coalesce("race_id", lit(0)))
        races = versions.groupBy("_race").agg(
            (F.min(BATCH_ID_COLUMN) < F.max(BATCH_ID_COLUMN)).alias("revised")
        )
        revised_races = materialize(races.where("revised").select("_race"))
        single_batch_df, multi_batch_df = (
            skew_join(versions, revised_races, "_race", how)
            for how in ("left_anti", "left_semi")
        )
        return single_batch_df.selectExpr(self._columns).unionByName(
            self._merge(multi_batch_df)
        )

    def revise(self, batch_id: int, scope: Scope, recompute: Transform) -> None:
        """Recompute the rows in ``scope`` from their state before ``batch_id``, and upsert the new and changed rows.

        Use this for results that depend on an entire group, such as race positions. With streaming state, each
        group would have to be processed by a single task.
        """
        previous_df = self.current(batch_id, scope)
        values_sql = f"struct({', '.join(self._values)})"
        joined_df = recompute(previous_df).join(
            previous_df.selectExpr(*self._keys, f"{values_sql} AS _stored"),
            self._keys,
            "left",
        )
        self.write(
            joined_df.where(f"_stored IS DISTINCT FROM {values_sql}").selectExpr(
                self._columns
            ),
            batch_id,
        )

    def _versions(
        self, before: int | None = None, ranges: Collection[int] | None = None
    ) -> DataFrame:
        if before is None:
            before = self.changes.next_batch()
            self._snapshots.refresh()
        # Historical reads replay the full log: older snapshots may have been deleted, but changes are always retained.
        snapshot_batch_id = (
            -1
            if self.changes.has(before + 1)
            else self._snapshots.latest(_last_complete_batch_id(before))
        )
        versions = self.changes.read(range(snapshot_batch_id + 1, before))
        if snapshot_batch_id >= 0:
            versions = versions.unionByName(
                self._snapshots.read(snapshot_batch_id, ranges)
            )
        return versions

    def _merge(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(self._keys).agg(*self._merged).selectExpr(self._columns)

    def _is_backfill(self, batch_id: int) -> bool:
        recent_changes = self.changes.read(
            range(batch_id + 1 - TRIGGERS_PER_SNAPSHOT, batch_id + 1)
        )
        if (
            row_count := recent_changes.count()
        ) < BACKFILL_ROWS_PER_TRIGGER * TRIGGERS_PER_SNAPSHOT:
            return False
        return (
            row_count
            < 2
            * recent_changes.agg(approx_count_distinct(xxhash64(*self._keys))).first()[
                0
            ]
        )


def _last_complete_batch_id(before: int) -> int:
    """Return the last batch ID whose snapshot is guaranteed complete, which requires a later batch to have written."""
    return before - 2


class _SnapshotStore:
    """Snapshots partitioned as ``batch_id=<n>/race_range=<r>``, each holding a range's full state after that batch."""

    def __init__(self, path: str, template_df: DataFrame):
        self._path = path
        self._spark = template_df.sparkSession
        self._schema = StructType(
            [
                *template_df.schema,
                StructField(BATCH_ID_COLUMN, LongType()),
                StructField(RACE_RANGE_COLUMN, LongType()),
            ]
        )
        self._own: set[tuple[int, int]] = set()
        make_folder(self._spark, path)
        self.refresh()

    def refresh(self) -> None:
        self._ranges = {
            batch_id: self._listed(batch_id)
            for batch_id in list_partition_values(self._spark, self._path)
        }

    def latest(self, max_batch_id: int) -> int:
        return max(
            (batch_id for batch_id in self._ranges if batch_id <= max_batch_id),
            default=-1,
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        publish(
            rows.withColumn(RACE_RANGE_COLUMN, race_range()),
            f"{self._path}/{BATCH_ID_COLUMN}={batch_id}",
            [RACE_RANGE_COLUMN],
        )
        self._ranges = self._ranges | {batch_id: self._listed(batch_id)}
        self._own.update((range_id, batch_id) for range_id in self._ranges[batch_id])

    def read(self, max_batch_id: int, ranges: Collection[int] | None) -> DataFrame:
        latest_snapshots = self._newest(max_batch_id).items()
        paths = (
            self._folder(range_id, batch_id)
            for range_id, batch_id in latest_snapshots
            if ranges is None or range_id in ranges
        )
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
            .drop(RACE_RANGE_COLUMN)
        )

    def discard_superseded(self, newer_batch_id: int) -> None:
        updated_ranges = self._ranges.get(newer_batch_id, ())
        superseded = {
            (range_id, batch_id)
            for range_id, batch_id in self._own
            if batch_id < newer_batch_id and range_id in updated_ranges
        }
        for range_id, batch_id in superseded:
            delete_folder(self._spark, self._folder(range_id, batch_id))
        self._own -= superseded

    def _newest(self, max_batch_id: int) -> dict[int, int]:
        return {
            range_id: batch_id
            for batch_id in sorted(self._ranges)
            if batch_id <= max_batch_id
            for range_id in self._ranges[batch_id]
        }

    def _listed(self, batch_id: int) -> set[int]:
        return set(
            list_partition_values(
                self._spark, f"{self._path}/{BATCH_ID_COLUMN}={batch_id}"
            )
        )

    def _folder(self, number: int, batch_id: int) -> str:
        return f"{self._path}/{BATCH_ID_COLUMN}={batch_id}/{RACE_RANGE_COLUMN}={number}"
