"""Replay recorded laps through the streaming jobs to backfill their tables or simulate a race weekend."""

import math
import time
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, unix_micros

from racelake.functions.nulls import all_not_null
from racelake.sources.storage import (
    list_names,
    make_folder,
    move,
    list_partition_values,
    scratch_folder,
    set_modification_time,
)
from racelake.streaming.feed import (
    DELIVERY_COLUMN,
    LEAD_FILE,
    Deliveries,
    read_lap_events,
)
from racelake.streaming.job import StreamingJob, running, stream_settings

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 5_000_000


class Replay:
    """A queue of staged deliveries that are replayed by moving them into the ``inbox`` folder."""

    def __init__(self, spark: SparkSession, staging_folder: str, inbox: str):
        self.inbox = inbox
        self._spark = spark
        self._staging = staging_folder
        self._waiting = deque(list_partition_values(spark, staging_folder))
        self._files = {
            delivery_id: list_names(
                spark, f"{staging_folder}/{DELIVERY_COLUMN}={delivery_id}"
            )
            for delivery_id in self._waiting
        }
        self._most_files = max(map(len, self._files.values()), default=1)
        make_folder(spark, inbox)

    def lap_events(self) -> DataFrame:
        """Read the inbox as a stream, with the per-trigger file limit set to fit the largest delivery."""
        return read_lap_events(self._spark, self.inbox, self._most_files)

    def deliveries(self) -> Deliveries:
        """Return a source that reads whole deliveries from the inbox, for use with ``play_as_backlog``."""
        return Deliveries(self._spark, self.inbox)

    def play(
        self,
        *jobs: StreamingJob,
        through: float = math.inf,
        beside: Sequence["Replay"] = (),
    ) -> None:
        """Run the jobs with one delivery per trigger, stopping after delivery ``through`` or when none remain.

        Replays of other feeds passed in ``beside`` advance in lockstep with this one.
        """
        with running(
            self._spark, jobs, stream_settings(self._spark, self.inbox)
        ) as queries:
            while pending_replays := [
                replay
                for replay in (self, *beside)
                if replay._waiting and replay._waiting[0] <= through
            ]:
                for replay in pending_replays:
                    replay._deliver(replay._waiting.popleft())
                for query in queries:
                    query.processAllAvailable()

    def play_as_backlog(self, *jobs: StreamingJob) -> None:
        """Move all deliveries to the inbox before starting jobs on ``deliveries``, simulating a post-outage backlog."""
        now = int(time.time())
        while self._waiting:
            delivery_id = self._waiting.popleft()
            folder = self._deliver(delivery_id)
            move(
                self._spark,
                f"{folder}/{self._files[delivery_id][0]}",
                f"{folder}/{LEAD_FILE}",
            )
            set_modification_time(
                self._spark, f"{folder}/{LEAD_FILE}", 1000 * (now - len(self._waiting))
            )
        with running(
            self._spark, jobs, stream_settings(self._spark, self.inbox)
        ) as queries:
            for query in queries:
                query.processAllAvailable()

    def _deliver(self, delivery_id: int) -> str:
        folder = f"{self.inbox}/{DELIVERY_COLUMN}={delivery_id}"
        move(self._spark, f"{self._staging}/{DELIVERY_COLUMN}={delivery_id}", folder)
        return folder


def replay_as_received(laps: DataFrame) -> AbstractContextManager[Replay]:
    """Replay lap events in their original arrival slices, including late events."""
    return _stage_replay(laps, col("slice_no"), "parquet")


def replay_in_time_order(
    laps: DataFrame, rows_per_delivery: int = ROWS_PER_DELIVERY
) -> AbstractContextManager[Replay]:
    """Replay the timestamped lap events in consecutive time ranges of bounded size, so that no event arrives late."""
    timestamped_laps = laps.where(all_not_null("lap_timestamp")).withColumn(
        "micros", unix_micros("lap_timestamp")
    )
    num_deliveries = max(
        MIN_DELIVERIES, math.ceil(timestamped_laps.count() / rows_per_delivery)
    )
    quantiles = timestamped_laps.approxQuantile(
        "micros",
        [i / num_deliveries for i in range(1, num_deliveries)],
        0.05 / num_deliveries,
    )
    splits = [-math.inf, *sorted(set(quantiles) or [0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="micros", outputCol=DELIVERY_COLUMN)
    return _stage_replay(
        bucketizer.transform(timestamped_laps).drop("micros"),
        col(DELIVERY_COLUMN).cast("int"),
        "parquet",
    )


def replay_upload(lines: DataFrame, file_name: str) -> AbstractContextManager[Replay]:
    """Replay the raw lines of one file, in order, as several files. The file count scales with the input."""
    upload_df = lines.where(col("file_name") == file_name)
    num_files = max(MIN_DELIVERIES, upload_df.rdd.getNumPartitions())
    sorted_df = (
        upload_df.repartitionByRange(num_files, "line_id")
        .sortWithinPartitions("line_id")
        .select("line_text")
    )
    return _stage_replay(sorted_df, spark_partition_id(), "text")


def replay_pit_stops(
    pit_stops: DataFrame, rows_per_file: int = ROWS_PER_DELIVERY
) -> AbstractContextManager[Replay]:
    """Replay pit stops as several files of bounded size. Stops have no date, so their order is arbitrary."""
    num_files = max(MIN_DELIVERIES, math.ceil(pit_stops.count() / rows_per_file))
    return _stage_replay(
        pit_stops.repartition(num_files), spark_partition_id(), "parquet"
    )


@contextmanager
def _stage_replay(
    rows: DataFrame, delivery: Column, file_format: str
) -> Iterator[Replay]:
    # Each task writes its own part of every delivery, so large deliveries avoid a shuffle and a single-task bottleneck.
    spark = rows.sparkSession
    writer = rows.withColumn(DELIVERY_COLUMN, delivery).write.partitionBy(
        DELIVERY_COLUMN
    )
    with scratch_folder(spark, "replay") as folder:
        writer.save(f"{folder}/staging", file_format)
        yield Replay(spark, f"{folder}/staging", f"{folder}/inbox")
