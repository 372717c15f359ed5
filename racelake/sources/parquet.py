"""Parquet table I/O. Every write reads the table back, so downstream steps start from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from racelake.sources.storage import create_session_folder


def read_with_schema_of(template_df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``template_df``."""
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(path)
        .selectExpr(template_df.columns)
    )


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire table at ``path``, removing any partitions that are absent from ``df``.

    Rebalancing compacts a small partition into one file and splits a large one across tasks. Disable it to
    avoid the shuffle when there are few enough partitions for every task to write to all of them.
    """
    return _overwrite(df, path, partition_by, "static", rebalance)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df``, leaving all other partitions untouched."""
    return _overwrite(df, path, partition_by, "dynamic", rebalance=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return publish(df, create_session_folder(df.sparkSession, "table"))


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    rebalance: bool,
) -> DataFrame:
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    )
    output_df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", list(partition_by)
    )
    return read_with_schema_of(df, path)
