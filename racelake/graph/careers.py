"""Build and analyse the career graph, which links drivers to the teams they raced for."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    struct,
    substring_index,
    when,
)

from racelake.functions.racing import is_win, points_scored
from racelake.graph.model import Graph, symmetrize_edges
from racelake.graph.pagerank import pagerank
from racelake.graph.triangles import triangle_counts
from racelake.lakehouse.silver import with_required_race_columns
from racelake.operators.joins import skew_join, union_all
from racelake.operators.pairs import tiled_join
from racelake.sources.parquet import materialize

# Driver and constructor ids overlap, so vertex ids are prefixed with their type.
_VERTEX_ID_PREFIXES = {"driver": "d:", "constructor": "c:"}


def build_career_graph(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> Graph:
    """Build a graph of all drivers and constructors. Edges hold the points and wins per driver, team and season."""
    entity_tables = {"driver": drivers, "constructor": constructors}
    vertices = union_all(
        table.select(
            vertex_id(kind).alias("id"),
            lit(kind).alias("type"),
            col(f"{kind}_name").alias("name"),
            "nationality",
        )
        for kind, table in entity_tables.items()
    )
    season_stats = (
        with_required_race_columns(results, races, "season")
        .groupBy("driver_id", "constructor_id", "season")
        .agg(F.sum(points_scored()).alias("points"), count_if(is_win()).alias("wins"))
    )
    for kind, table in entity_tables.items():
        season_stats = skew_join(season_stats, table, f"{kind}_id", "left_semi")
    src = vertex_id("driver").alias("src")
    dst = vertex_id("constructor").alias("dst")
    return Graph(
        vertices,
        season_stats.select(
            "driver_id", "constructor_id", "season", src, dst, "points", "wins"
        ),
    )


def career_leverage(careers: Graph) -> DataFrame:
    """Compute PageRank weighted by the points each driver scored for each team.

    Edges are symmetrized. With only driver-to-team edges, drivers would have no incoming edges and would all tie.
    """
    weighted_edges = (
        careers.edges.groupBy("src", "dst")
        .agg(F.sum("points").alias("points"))
        .where(col("points") > 0)
    )
    return _split_vertex_id(
        pagerank(
            Graph(careers.vertices, symmetrize_edges(weighted_edges)), weight="points"
        )
    )


def career_triangle_counts(careers: Graph) -> DataFrame:
    """Count neighbours and triangles per vertex, treating team-mates in the same season as adjacent.

    Without team-mate edges the graph is bipartite and has no triangles.
    """
    memberships = careers.edges.select(
        struct("constructor_id", "season").alias("clique"), col("src").alias("id")
    )
    return _split_vertex_id(triangle_counts(careers, memberships))


def count_shared_drivers(careers: Graph) -> DataFrame:
    """Count the drivers shared by each pair of constructors, and rank the pairs by that count."""
    driver_teams = materialize(
        careers.edges.select("driver_id", "constructor_id").distinct()
    )
    pairs = materialize(
        tiled_join(
            driver_teams.toDF("driver_id", "constructor_a"),
            driver_teams.toDF("driver_id", "constructor_b"),
            ["driver_id"],
        )
        .where(col("constructor_a") < col("constructor_b"))
        .groupBy("constructor_a", "constructor_b")
        .agg(count("*").alias("driver_count"))
    )
    # Derive ranks from a histogram with one row per distinct count to avoid a global sort of the pairs.
    num_higher_ranked = F.sum("count").over(Window.orderBy(desc("driver_count"))) - col(
        "count"
    )
    ranks = (
        pairs.groupBy("driver_count")
        .count()
        .select("driver_count", (num_higher_ranked + 1).alias("pair_rank"))
    )
    return skew_join(pairs, ranks, "driver_count")


def vertex_id(kind: str, column: str | None = None) -> Column:
    """Build a ``driver`` or ``constructor`` vertex id from the entity id in ``column`` (default: ``<kind>_id``)."""
    return concat(
        lit(_VERTEX_ID_PREFIXES[kind]), col(column or f"{kind}_id").cast("string")
    )


def to_entity_id(column: str) -> Column:
    """Extract the driver or constructor id from a vertex id column."""
    return substring_index(column, ":", -1).cast("long")


def _split_vertex_id(df: DataFrame) -> DataFrame:
    """Replace the prefixed ``id`` with ``vertex_type`` and ``vertex_id``, the original driver or constructor id."""
    kind = when(
        col("id").startswith(_VERTEX_ID_PREFIXES["driver"]), "driver"
    ).otherwise("constructor")
    return df.select(
        kind.alias("vertex_type"), to_entity_id("id").alias("vertex_id"), "*"
    ).drop("id")
