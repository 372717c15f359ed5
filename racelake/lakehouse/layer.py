"""A layer is a mapping from table name to DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from racelake.operators.joins import union_all
from racelake.sources.camel_case import camel_case_name

type Layer = Mapping[str, DataFrame]


class LazyLayer(Mapping[str, DataFrame]):
    """A layer that builds each DataFrame on first access, so a job reads only the files it needs."""

    def __init__(self, names: Iterable[str], build_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._plan = cache(build_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._plan(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def register_views(tables: Layer, *, camel_case: bool = False) -> None:
    """Register each table as a temp view under its name, optionally with the legacy camelCase column names."""
    for name, df in tables.items():
        view = (
            df.toDF(*(camel_case_name(name, column) for column in df.columns))
            if camel_case
            else df
        )
        view.createOrReplaceTempView(name)


def fill_missing_table_counts(counts: DataFrame, tables: Layer) -> DataFrame:
    """Add zero counts for empty tables, whose ``table_name`` is missing from ``counts``."""
    table_names = counts.sparkSession.tvf.explode(lit(list(tables))).toDF("table_name")
    return table_names.join(counts, "table_name", "left").fillna(0)


def row_counts(tables: Layer) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, in a single pass that reads no columns."""
    combined = union_all(
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    return fill_missing_table_counts(
        combined.groupBy("table_name").agg(count("*").alias("row_count")), tables
    )


def season_counts(tables: Layer) -> DataFrame:
    """Return ``row_count`` per ``table_name`` and ``season``. The season is null for tables without that column."""

    def select_season(name: str, df: DataFrame) -> DataFrame:
        season = col("season") if "season" in df.columns else lit(None).cast("int")
        return df.select(lit(name).alias("table_name"), season.alias("season"))

    combined = union_all(select_season(name, df) for name, df in tables.items())
    return combined.groupBy("table_name", "season").agg(count("*").alias("row_count"))
