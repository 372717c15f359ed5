"""Jobs on the constructor lineage graph and the career graph."""

from pyspark.sql import DataFrame, SparkSession

from racelake.graph import careers, heritage, lineage
from racelake.graph.model import Graph
from racelake.graph.pagerank import pagerank
from racelake.graph.paths import all_shortest_paths, distances_from
from racelake.lakehouse.build import silver_tables
from racelake.sources.archive import read_archived
from racelake.sources.storage import create_work_folder, create_session_folder


def lineage_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the lineage graph's ``vertices`` and ``edges``, and return each team with its statistics and degrees."""
    graph = _load_lineage_graph(spark, data_dir).publish(
        out_dir or create_work_folder(spark, "lineage")
    )
    return lineage.with_lineage_degrees(graph).withColumnsRenamed(
        {"id": "constructor_id", "name": "constructor_name"}
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rebranding, acquisition and split edges between known teams, excluding self-loops."""
    return _load_lineage_graph(spark, data_dir).edges


def lineage_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's PageRank in the lineage graph."""
    return pagerank(_load_lineage_graph(spark, data_dir)).toDF(
        "constructor_id", "score"
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's dynasty (connected component) and its size, which is 1 for an isolated team."""
    return lineage.assign_dynasties(_load_lineage_graph(spark, data_dir))


def lineage_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from every constructor to each of its descendants."""
    return all_shortest_paths(_load_lineage_graph(spark, data_dir)).toDF(
        "ancestor_id", "descendant_id", "hops"
    )


def lineage_winner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the undirected hop count from each team to the nearest team that has won a race."""
    graph = _load_lineage_graph(spark, data_dir)
    return distances_from(
        graph, graph.vertices.where("total_wins > 0"), directed=False
    ).toDF("constructor_id", "hops")


def lineage_team_path(
    spark: SparkSession,
    data_dir: str,
    pairs: DataFrame | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Find the shortest path between each pair of teams. Defaults to the two most successful teams per dynasty."""
    graph = _load_lineage_graph(spark, data_dir)
    return lineage.find_team_paths(
        graph, lineage.get_top_team_pairs(graph) if pairs is None else pairs, max_hops
    )


def lineage_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all successor chains spanning three generations."""
    return lineage.find_successor_chains(_load_lineage_graph(spark, data_dir))


def dynasty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dynasty's teams, seasons, wins and most successful member."""
    return lineage.dynasty_summary(_load_lineage_graph(spark, data_dir))


def career_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the career graph's ``vertices`` and ``edges``, and return the edges."""
    return (
        _load_career_graph(spark, data_dir)
        .publish(out_dir or create_work_folder(spark, "careers"))
        .edges
    )


def career_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all driver and constructor vertices, with IDs that are unique across both types."""
    return _load_career_graph(spark, data_dir).vertices


def career_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the career leverage (PageRank) of every driver and constructor."""
    return careers.career_leverage(_load_career_graph(spark, data_dir))


def career_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure driver and team connectivity by triangle count in the career graph with teammate edges added."""
    return careers.career_triangle_counts(_load_career_graph(spark, data_dir))


def shared_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank constructor pairs by the number of drivers who raced for both."""
    return careers.count_shared_drivers(_load_career_graph(spark, data_dir))


def graph_motif_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Use motif search to find mergers, revivals, and drivers who did or did not move to their team's successor."""
    graph = heritage.build_heritage_graph(
        _load_lineage_graph(spark, data_dir), _load_career_graph(spark, data_dir)
    )
    return heritage.find_heritage_motifs(
        graph.publish(out_dir or create_session_folder(spark, "heritage"))
    )


def _load_lineage_graph(spark: SparkSession, data_dir: str) -> Graph:
    constructors, results, races = silver_tables(
        spark, data_dir, "constructors", "results", "races"
    )
    return lineage.build_lineage_graph(
        constructors,
        read_archived(spark, data_dir, "constructor_links"),
        results,
        races,
    )


def _load_career_graph(spark: SparkSession, data_dir: str) -> Graph:
    return careers.build_career_graph(
        *silver_tables(spark, data_dir, "results", "races", "drivers", "constructors")
    )
