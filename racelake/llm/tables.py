"""Helpers to materialize intermediate tables in shared storage, build literals, and filter a corpus by key."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from racelake.session import SHUFFLE_PARTITIONS_KEY
from racelake.sources.storage import scratch_folder, create_session_folder

MAX_BUCKETS = 100_000

# By default Parquet buffers 100 rows before checking their size, and readers hold a whole row group in memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
_WORK_DIR: ContextVar[str] = ContextVar("work_area")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def work_area(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created in this context in a temporary folder that is deleted on exit."""
    with scratch_folder(spark, "corpus") as folder:
        token = _WORK_DIR.set(folder)
        try:
            yield
        finally:
            _WORK_DIR.reset(token)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, so it is computed once and survives executor loss.

    If given, ``folder`` must be empty. Otherwise the table is deleted when the ``work_area`` or application exits.
    """
    folder = folder or _new_work_dir(df.sparkSession)
    df.write.parquet(folder, "append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_large_rows(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``store``, but tuned for multi-megabyte rows."""
    folder = folder or _new_work_dir(df.sparkSession)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(folder, "append")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_bucketed(df: DataFrame, key: str, folder: str | None = None) -> DataFrame:
    """Like ``store_large_rows``, but bucketed so that a join on ``key`` does not shuffle this table."""
    spark = df.sparkSession
    table_name = f"racelake_{uuid.uuid4().hex}"
    writer = df.write.options(**_LARGE_ROW_WRITE_OPTIONS).bucketBy(
        min(get_shuffle_partitions(spark), MAX_BUCKETS), key
    )
    writer.saveAsTable(table_name, "parquet", path=folder or _new_work_dir(spark))
    bucketed_df = spark.table(table_name)
    # The plan has already captured the bucket spec, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def collection_literal(value: Sequence | Mapping, sql_type: str) -> Column:
    """Build an array or map literal, passed to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), sql_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )


def row_key(*columns: str) -> Column:
    """Build a composite key of ``doc_id`` and a hash of ``columns``, to distinguish rows with null or duplicate ids."""
    hash_inputs = [expr for name in columns for expr in (col(name), col(name).isNull())]
    # Match the nullable type of a stored key, so joins avoid a cast that would trigger a shuffle.
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<id: long, content: long>"
    )


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents, unchanged, whose key is not in the single-column ``excluded_keys``.

    Materialize ``excluded_keys`` first, so Spark can broadcast it if small and split skewed partitions otherwise.
    """
    key_col = _unused_column_name(docs)
    return (
        docs.withColumn(key_col, key)
        .join(excluded_keys.toDF(key_col), key_col, "left_anti")
        .drop(key_col)
    )


def select_one_per_key(
    docs: DataFrame, key: Column, included_keys: DataFrame
) -> DataFrame:
    """Return one document, unchanged, for each key in the single-column ``included_keys``."""
    key_col = _unused_column_name(docs)
    row_num_col = f"{key_col}_copy"
    ranked_df = docs.withColumn(key_col, key).withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    # Use an inner join: a semi join could be pushed below the window, shuffling the texts twice.
    return (
        ranked_df.where(col(row_num_col) == 1)
        .join(included_keys.toDF(key_col).distinct(), key_col)
        .drop(key_col, row_num_col)
    )


def _new_work_dir(spark: SparkSession) -> str:
    parent_dir = _WORK_DIR.get(None)
    return (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else create_session_folder(spark, "corpus")
    )


def _unused_column_name(df: DataFrame) -> str:
    return "key".rjust(max(map(len, df.columns)) + 1, "_")
