"""Build and analyse the constructor lineage graph of team successions, acquisitions and splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from racelake.functions.racing import is_win
from racelake.graph.components import connected_components
from racelake.graph.model import Graph, simple_edges
from racelake.graph.paths import find_two_hop_paths, route_steps
from racelake.lakehouse.silver import with_race_columns
from racelake.operators.joins import skew_join

_GENERATIONS = ("first", "second", "third")


def build_lineage_graph(
    constructors: DataFrame, links: DataFrame, results: DataFrame, races: DataFrame
) -> Graph:
    """Build a graph of all constructors with their seasons and wins, dropping duplicate edges and self-loops.

    ``links`` (``src``, ``dst``, ``relationship``) is external data, so rows with an unknown endpoint are also dropped.
    """
    team_stats = (
        with_race_columns(results, races, "season")
        .groupBy(col("constructor_id").alias("id"))
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count_if(is_win()).alias("total_wins"),
        )
    )
    teams = constructors.selectExpr(
        "constructor_id AS id", "constructor_name AS name", "nationality"
    )
    edges = links.where(col("src") != col("dst"))
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, teams.select(col("id").alias(endpoint)), endpoint, "left_semi"
        )
    vertices = teams.join(team_stats, "id", "left").fillna({"total_wins": 0})
    return Graph(vertices, edges.select("src", "dst", "relationship").distinct())


def with_lineage_degrees(lineage: Graph) -> DataFrame:
    """Return the vertices with counts of their distinct ``predecessors`` and ``successors``."""
    endpoints = simple_edges(lineage.edges).select(
        posexplode(array("src", "dst")).alias("is_dst", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        count_if(col("is_dst") == 1).alias("predecessors"),
        count_if(col("is_dst") == 0).alias("successors"),
    )
    return lineage.vertices.join(degrees, "id", "left").fillna(
        {"predecessors": 0, "successors": 0}
    )


def assign_dynasties(lineage: Graph) -> DataFrame:
    """Return each team's ``dynasty_id`` (the smallest id in its connected component) and ``dynasty_size``."""
    members = connected_components(lineage).toDF("constructor_id", "dynasty_id")
    sizes = members.groupBy("dynasty_id").agg(count("*").alias("dynasty_size"))
    return skew_join(members, sizes, "dynasty_id")


def dynasty_summary(lineage: Graph) -> DataFrame:
    """Return the member count, season range, total wins and top team of each dynasty with at least two members."""
    members = lineage.vertices.join(connected_components(lineage), "id")
    return (
        members.groupBy(col("component").alias("dynasty_id"))
        .agg(
            count("*").alias("members"),
            F.min("first_season").alias("first_season"),
            F.max("last_season").alias("last_season"),
            F.sum("total_wins").alias("total_wins"),
            min_by("id", struct(-col("total_wins"), "id")).alias("top_constructor_id"),
        )
        .where(col("members") > 1)
    )


def get_top_team_pairs(lineage: Graph) -> DataFrame:
    """Return the team with the most wins (``from_id``) and the runner-up (``to_id``) of each multi-team dynasty."""
    # Each task shuffles only its local top two rows per dynasty.
    win_rank = row_number().over(
        Window.partitionBy("component").orderBy(desc("total_wins"), "id")
    )
    top_teams = (
        lineage.vertices.join(connected_components(lineage), "id")
        .withColumn("place", win_rank)
        .where("place <= 2")
    )
    pairs = (
        top_teams.groupBy("component")
        .pivot("place", [1, 2])
        .agg(F.min("id"))
        .drop("component")
    )
    return pairs.toDF("from_id", "to_id").dropna()


def find_team_paths(
    lineage: Graph, pairs: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Find the shortest undirected path between each ``from_id`` and ``to_id``, returning one row per team on it.

    ``direction`` indicates whether the edge to that team was traversed forward or backward. Pairs that are
    disconnected or more than ``max_hops`` apart are omitted.
    """
    steps = route_steps(lineage, pairs, directed=False, max_hops=max_hops)
    steps = steps.withColumnsRenamed({"previous_id": "src", "id": "dst"})
    steps = skew_join(
        steps,
        simple_edges(lineage.edges).withColumn("along", lit(True)),
        ["src", "dst"],
        "left",
    )
    return skew_join(
        steps, lineage.vertices.selectExpr("id AS dst", "name"), "dst"
    ).select(
        "from_id",
        "to_id",
        "step_no",
        col("dst").alias("constructor_id"),
        col("name").alias("constructor_name"),
        when(col("along"), "forward")
        .when(col("step_no") > 0, "backward")
        .alias("direction"),
        "hops",
    )


def find_successor_chains(lineage: Graph) -> DataFrame:
    """Return the ids and names of the three teams in every two-hop succession chain."""
    chains = find_two_hop_paths(lineage)
    for generation in _GENERATIONS:
        names = lineage.vertices.select("id", "name").toDF(
            f"{generation}_id", f"{generation}_name"
        )
        chains = skew_join(chains, names, f"{generation}_id")
    return chains
