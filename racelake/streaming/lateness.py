"""Exact late-event filtering for micro-batch jobs.

``withWatermark`` drops late rows only in stateful operators, only after their window has closed, and without
reporting which. ``LateEventFilter`` applies the same rule to every row, so late laps can be counted and audited.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    get_json_object,
    isnull,
    lit,
    substring_index,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from racelake.concurrency import run_concurrently
from racelake.sources.storage import make_folder, read_json, write_json
from racelake.streaming.change_log import BATCH_ID_COLUMN, BatchTable
from racelake.streaming.feed import DELIVERY_COLUMN
from racelake.streaming.job import StreamingJob, checkpointed_writer

ALLOWED_LATENESS = timedelta(seconds=10)

_MICROSECOND = timedelta(microseconds=1)


def shift_timestamp(column: str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact offset. Adding an interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(column) + offset // _MICROSECOND)


def to_spark_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // _MICROSECOND} microseconds"


def with_event_time(
    events: DataFrame, offset: timedelta, allowance: timedelta
) -> DataFrame:
    """Add a watermarked ``event_time`` column, ``lap_timestamp`` plus ``offset``, for Spark's stateful operators.

    Spark's watermark starts at the Unix epoch, so seasons before 1970 would be silently dropped without the offset.
    """
    shifted_events = events.withColumn(
        "event_time", shift_timestamp("lap_timestamp", offset)
    )
    return shifted_events.withWatermark("event_time", to_spark_interval(allowance))


class LateEventFilter:
    """Filters late events using a feed's maximum ``lap_timestamp`` over all races, persisted across restarts.

    A delivery's cutoff is the maximum timestamp of all earlier deliveries minus the allowed lateness. It is the
    same whether deliveries are processed individually or in a single batch after an outage.
    """

    def __init__(self, folder: str, allowance: timedelta = ALLOWED_LATENESS):
        self._folder = folder
        self._allowance_micros = allowance // timedelta(microseconds=1)

    def with_cutoff(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``cutoff`` column, which is null if no earlier delivery had a timestamp."""
        spark = batch.sparkSession
        # State: the latest delivery, the maximum timestamp before it, and the maximum timestamp including it.
        last_delivery, prev_max_ts, max_ts = (
            read_json(spark, f"{self._folder}/{batch_id - 1}.json")
            if batch_id
            else [None] * 3
        )
        map_args = []
        for delivery, delivery_max_ts in sorted(
            batch.groupBy(DELIVERY_COLUMN)
            .agg(F.max(unix_micros("lap_timestamp")))
            .collect()
        ):
            if delivery != last_delivery:
                last_delivery, prev_max_ts = delivery, max_ts
            max_ts = max(
                (ts for ts in (max_ts, delivery_max_ts) if ts is not None), default=None
            )
            map_args += [lit(delivery), lit(prev_max_ts)]
        write_json(
            spark,
            f"{self._folder}/{batch_id}.json",
            [last_delivery, prev_max_ts, max_ts],
        )
        prev_max_ts_col = try_element_at(
            create_map(*map_args).cast("map<int,bigint>"), DELIVERY_COLUMN
        )
        return batch.withColumn(
            "cutoff", timestamp_micros(prev_max_ts_col - self._allowance_micros)
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the on-time rows with a non-null timestamp, dropping the ``delivery`` column."""
        return (
            self.with_cutoff(batch, batch_id)
            .where(_is_on_time())
            .drop("cutoff", DELIVERY_COLUMN)
        )

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Return each ``batch_id`` with the latest ``delivery`` read by the end of that batch."""
        make_folder(spark, self._folder)
        return spark.read.text(self._folder).select(
            substring_index("_metadata.file_name", ".", 1)
            .cast("long")
            .alias(BATCH_ID_COLUMN),
            get_json_object("value", "$[0]").cast("int").alias(DELIVERY_COLUMN),
        )


def late_laps_job(
    events: DataFrame, folder: str, allowance: timedelta = ALLOWED_LATENESS
) -> StreamingJob:
    """Build a job that writes on-time laps to ``accepted``. Its result counts accepted and dropped rows per delivery."""
    late_filter = LateEventFilter(f"{folder}/clock", allowance)
    accepted_table = BatchTable(f"{folder}/accepted", events)
    metrics_table = BatchTable(
        f"{folder}/losses",
        _count_accepted_and_late(events.withColumn("cutoff", col("lap_timestamp"))),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events_with_cutoff = late_filter.with_cutoff(batch, batch_id)
        run_concurrently(
            batch.sparkSession,
            lambda: accepted_table.write(
                events_with_cutoff.where(_is_on_time()).drop("cutoff"), batch_id
            ),
            lambda: metrics_table.write(
                _count_accepted_and_late(events_with_cutoff), batch_id
            ),
        )

    def read_metrics() -> DataFrame:
        count_columns = ("accepted_rows", "late_rows", "untimed_rows")
        return (
            metrics_table.read()
            .groupBy(DELIVERY_COLUMN, "cutoff")
            .agg(*(F.sum(column).alias(column) for column in count_columns))
        )

    return StreamingJob(
        checkpointed_writer(events, folder).foreachBatch(process_batch), read_metrics
    )


def _count_accepted_and_late(events_with_cutoff: DataFrame) -> DataFrame:
    return events_with_cutoff.groupBy(DELIVERY_COLUMN, "cutoff").agg(
        count_if(_is_on_time()).alias("accepted_rows"),
        count_if(col("lap_timestamp") < col("cutoff")).alias("late_rows"),
        count_if(isnull("lap_timestamp")).alias("untimed_rows"),
    )


def _is_on_time() -> Column:
    return col("lap_timestamp") >= coalesce("cutoff", "lap_timestamp")
