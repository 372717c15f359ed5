"""Business queries in Spark SQL over views, one file per query, for analysts to read, copy and adapt."""

from collections.abc import Iterable, Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit

from racelake.analytics.championships import MECHANICAL_FAILURES
from racelake.analytics.circuits import WET_CIRCUITS
from racelake.analytics.pit_strategy import UNDERCUT_LAPS
from racelake.concurrency import parallel_map
from racelake.functions.racing import era
from racelake.lakehouse.build import Lakehouse
from racelake.lakehouse.layer import Layer
from racelake.operators.joins import union_all
from racelake.sources.parquet import publish

# Maps each query name to the key columns of its result.
QUERY_KEY_COLUMNS = {
    "circuit_profitability": ("constructor_id", "circuit_id"),
    "grid_to_finish": ("circuit_id", "era", "grid"),
    "grid_podium_rate": ("circuit_id", "grid"),
    "qualifying_vs_race_pace": ("circuit_id",),
    "pit_strategy_by_decade": ("decade",),
    "undercut_pioneers": ("constructor_id",),
    "constructor_dominance": ("constructor_id", "start_season"),
    "home_advantage": ("driver_id",),
    "wet_circuit_performance": ("constructor_id", "season"),
    "fastest_lap_trends": ("circuit_id", "season"),
    "reliability_titles": ("season",),
}

DEFAULT_PARAMETERS = {
    "mechanical_failures": list(MECHANICAL_FAILURES),
    "undercut_laps": UNDERCUT_LAPS,
    "wet_circuits": list(WET_CIRCUITS),
}


def build_analyst_views(lakehouse: Lakehouse) -> Layer:
    """Return the tables used by the queries, keyed by view name. Join ``race_calendar`` for season and era.

    ``reported_laps`` includes untimed laps, which still have a position.
    """
    silver = lakehouse.silver
    return {
        **{
            f"race_{table}": silver[table].drop("season")
            for table in ("results", "pit_stops")
        },
        **{
            f"race_{table}": silver[table]
            for table in ("drivers", "circuits", "statuses")
        },
        "race_calendar": silver["races"].withColumn("era", era("season")),
        "reported_laps": lakehouse.bronze["lap_times"],
    }


def run_query(
    spark: SparkSession, query_name: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run the named SQL query, with ``parameters`` overriding ``DEFAULT_PARAMETERS``.

    The views from ``build_analyst_views`` must already be registered.
    """
    sql = resources.files(__name__).joinpath(f"{query_name}.sql").read_text()
    return spark.sql(sql, {**DEFAULT_PARAMETERS, **(parameters or {})})


def publish_query_results(
    spark: SparkSession, folder: str, query_names: Iterable[str] = QUERY_KEY_COLUMNS
) -> Layer:
    """Run the queries concurrently and overwrite each result table in ``folder``."""
    return parallel_map(
        spark,
        lambda query_name: publish(
            run_query(spark, query_name), f"{folder}/{query_name}"
        ),
        query_names,
    )


def unpivot_query_results(query_results: Layer) -> DataFrame:
    """Unpivot all query results into one table, with a row per ``question``, ``row_key`` and ``column_name``.

    Doubles are stored in ``figure``. All other values are cast to string and stored in ``exact_value``.
    """

    def value_struct_sql(name: str, dtype: str) -> str:
        double_expr, string_expr = (
            (name, "NULL") if dtype == "double" else ("NULL", name)
        )
        return f"struct('{name}' AS column_name, double({double_expr}) AS figure, string({string_expr}) AS exact_value)"

    def unpivot_result(query_name: str, df: DataFrame) -> DataFrame:
        key_columns = QUERY_KEY_COLUMNS[query_name]
        row_key = concat_ws(
            "/", *(col(name).cast("string") for name in key_columns)
        ).alias("row_key")
        values = array(
            *(
                expr(value_struct_sql(name, dtype))
                for name, dtype in df.dtypes
                if name not in key_columns
            )
        )
        return df.select(lit(query_name).alias("question"), row_key, inline(values))

    return union_all(
        unpivot_result(query_name, df) for query_name, df in query_results.items()
    )
