"""Helpers to build small tables and to compare results with DuckDB."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from racelake.lakehouse.bronze import with_audit_columns
from racelake.lakehouse.layer import Layer, LazyLayer
from racelake.lakehouse.silver import conform
from racelake.sources.schemas import ARCHIVE_SCHEMAS, SOURCE_SCHEMAS, column_types

# Simulate large inputs on small test data: disable broadcast joins and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_archive_path(name: str) -> str:
    """Return the directory of the named sample archive."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, records: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    types = column_types(schema)
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(types, record))
        for record in records
    ]
    assert all(record.keys() <= types.keys() for record in row_dicts)
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from the given records."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_records(columns: str, *values: tuple) -> list[dict]:
    """Convert tuples to records containing only the given space-separated columns."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_bronze_layer(spark: SparkSession, **tables: Iterable[Mapping]) -> Layer:
    """Build a bronze layer from the given rows. Unspecified tables are empty."""
    return LazyLayer(
        SOURCE_SCHEMAS,
        lambda name: with_audit_columns(
            make_df(spark, SOURCE_SCHEMAS[name], tables.get(name, [])), f"{name}.csv"
        ),
    )


def make_silver_layer(spark: SparkSession, **tables: Iterable[Mapping]) -> Layer:
    """Build a silver layer from the given source rows."""
    return conform(make_bronze_layer(spark, **tables))


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to a Parquet archive and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def pairwise_auc(labels_and_scores: Sequence[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positives, negatives = (
        [score for label, score in labels_and_scores if label == target]
        for target in (1, 0)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the query's final stage."""
    # Hash every column so that the optimizer cannot prune any column, join or window from the plan.
    per_task = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("hash")
    ).groupBy("task")
    row_counts = [
        row.size
        for row in per_task.agg(count("*").alias("size"), F.max("hash")).collect()
    ]
    return max(row_counts) / sum(row_counts)


def run_sql(sql: str, archive: str) -> pa.Table:
    """Run SQL in DuckDB with the archive tables registered as views."""
    with duckdb.connect() as connection:
        for name in ARCHIVE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, archive: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result, ignoring row order."""
    assert_table_matches_sql(df.toArrow(), sql, archive)


def assert_table_matches_sql(actual: pa.Table, sql: str, archive: str) -> None:
    """Assert that an Arrow table has the same schema and rows as the DuckDB result, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(run_sql(sql, archive))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name}: {actual.take([index]).to_pylist()} should have {expected_value}"


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    normalized = table.cast(
        pa.schema({field.name: normalize_type(field.type) for field in table.schema})
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
