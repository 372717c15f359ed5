"""Streaming job definition, lifecycle helpers and common sinks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from racelake.session import (
    LOCAL_CHECKPOINT_SETTINGS,
    SHUFFLE_PARTITIONS_KEY,
    ROCKSDB_STATE_STORE_SETTINGS,
    overriding,
    resolve_settings,
)
from racelake.sources.parquet import read_with_schema_of
from racelake.sources.storage import is_local_path
from racelake.streaming.change_log import ChangeLog


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer and a ``result`` callable that reads the output written so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]


@contextmanager
def running(
    spark: SparkSession,
    jobs: Iterable[StreamingJob],
    settings: Mapping[str, str] | None = None,
) -> Iterator[list[StreamingQuery]]:
    """Start the jobs with the given settings, and stop them all when the context exits or any job fails to start."""
    with ExitStack() as stack:
        queries = []
        # A query copies the session's settings when it starts.
        with overriding(spark, settings or {}):
            for job in jobs:
                queries.append(job.writer.start())
                stack.callback(queries[-1].stop)
        yield queries


def stream_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the Spark settings for live or replay jobs that checkpoint under ``folder``.

    RocksDB is used regardless of state size, unless the session configures a state store. Each state partition writes
    files on every micro-batch, so partitions are capped at one per core. Spark fixes the count at a job's first start.
    """
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    defaults = ROCKSDB_STATE_STORE_SETTINGS | (
        LOCAL_CHECKPOINT_SETTINGS if is_local_path(spark, folder) else {}
    )
    return resolve_settings(spark, defaults) | {
        SHUFFLE_PARTITIONS_KEY: str(num_partitions)
    }


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints its offsets and state under ``folder``."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def build_append_job(stream: DataFrame, folder: str) -> StreamingJob:
    """Build a job that appends each row exactly once to the ``rows`` Parquet table under ``folder``."""
    path = f"{folder}/rows"
    writer = (
        checkpointed_writer(stream, folder)
        .outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    return StreamingJob(writer, lambda: read_with_schema_of(stream, path))


def build_update_job(
    agg_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamingJob:
    """Build a job that upserts a streaming aggregation into a change log. The result is the latest row per key."""
    change_log = ChangeLog(folder, agg_df, keys)
    return StreamingJob(
        checkpointed_writer(agg_df, folder)
        .outputMode("update")
        .foreachBatch(change_log.write),
        change_log.result,
    )
