"""Exact neighbour and triangle counts per vertex.

Besides its plain edges, a graph may have *cliques*: fully connected groups, such as the team-mates of one
season. Small cliques are expanded into edges. Expanding a large one would produce a quadratic number of edges and
a cubic number of triangles, so its counts are computed arithmetically from its ``cohorts``. Every edge is then
either implied by a large clique or plain, and triangles are counted by case: three, two, one or no plain edges.

Triples within large cliques are never enumerated. The number of vertices that share a clique with both endpoints
of an edge follows by inclusion-exclusion: the reach of each endpoint's clique set, summed, minus that of their union.
The cost scales with the overlapping cohort pairs and their distinct unions, not with the number of members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from racelake.concurrency import run_concurrently
from racelake.graph.cohorts import (
    find_cohorts,
    compute_overlap_weights,
    clique_sets_overlap,
    find_overlapping_cohorts,
    union_clique_sets,
)
from racelake.graph.model import Graph, symmetrize_edges, undirected_edges
from racelake.operators.joins import skew_join, union_all
from racelake.operators.pairs import tiled_join
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import scratch_folder

MAX_SMALL_CLIQUE_SIZE = 64


def triangle_counts(
    graph: Graph,
    cliques: DataFrame | None = None,
    size_threshold: int = MAX_SMALL_CLIQUE_SIZE,
) -> DataFrame:
    """Return ``id``, ``neighbours`` and ``triangles`` for every vertex. Edges are undirected and deduplicated.

    ``cliques`` has one row per ``clique`` and member ``id``. ``size_threshold`` affects performance, never the result.
    """
    with scratch_folder(graph.vertices.sparkSession, "triangles") as scratch_dir:
        edges, large_cliques = graph.edges.select("src", "dst"), None
        if cliques is not None:
            clique_edges, large_cliques = _split_cliques(
                cliques, size_threshold, scratch_dir
            )
            edges = edges.unionByName(clique_edges)
        edges = undirected_edges(edges)
        partial_counts = (
            _count_with_three_plain_edges(edges, scratch_dir)
            if large_cliques is None
            else _count_with_large_cliques(edges, large_cliques, scratch_dir)
        )
        return materialize(
            union_all([_select_partial_counts(graph.vertices, "id"), *partial_counts])
            .groupBy("id")
            .agg(
                expr("sum(neighbours) AS neighbours"),
                expr("sum(corners) div 2 AS triangles"),
            )
        )


def _select_partial_counts(
    df: DataFrame, vertex_expr: str, neighbours: str = "0", corners: str = "0"
) -> DataFrame:
    """Select partial counts per vertex. ``corners`` counts ordered pairs of adjacent neighbours: two per triangle."""
    return df.selectExpr(
        f"{vertex_expr} AS id",
        f"bigint({neighbours}) AS neighbours",
        f"bigint({corners}) AS corners",
    )


def _split_cliques(
    cliques: DataFrame, size_threshold: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of the small cliques and the members of the large ones (``None`` if there are none)."""
    with_sizes = publish(
        skew_join(cliques, cliques.groupBy("clique").count(), "clique"),
        f"{scratch_dir}/cliques",
    )
    small, large = (
        with_sizes.where(f"count {comparison} {size_threshold}").select("clique", "id")
        for comparison in ("<=", ">")
    )
    edges = (
        small.toDF("clique", "src")
        .join(small.toDF("clique", "dst"), "clique")
        .where("src < dst")
        .drop("clique")
    )
    return edges, None if large.isEmpty() else large


def _count_with_three_plain_edges(
    edges: DataFrame, scratch_dir: str
) -> list[DataFrame]:
    """Count plain-edge neighbours and triangles with three plain edges.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree at about
    sqrt(2 * edges), so the neighbours of a hub are never paired with each other.
    """
    degrees = symmetrize_edges(edges).groupBy("src").count()
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    oriented = edges.selectExpr(
        "if(src_degree <= dst_degree, src, dst)",
        "if(src_degree <= dst_degree, dst, src)",
    )
    oriented = publish(oriented.toDF("src", "dst"), f"{scratch_dir}/upward")
    wedges = tiled_join(
        oriented.toDF("fork", "src"), oriented.toDF("fork", "dst"), ["fork"]
    ).where("src < dst")
    closing_edges = oriented.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return [
        _select_partial_counts(oriented, "explode(array(src, dst))", neighbours="1"),
        _select_partial_counts(
            skew_join(wedges, closing_edges, ["src", "dst"], "left_semi"),
            "explode(array(fork, src, dst))",
            corners="2",
        ),
    ]


def _count_with_large_cliques(
    edges: DataFrame, large_cliques: DataFrame, scratch_dir: str
) -> list[DataFrame]:
    members, cohorts = find_cohorts(large_cliques, scratch_dir)
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            members.select("id", "cliques").toDF(endpoint, f"{endpoint}_cliques"),
            endpoint,
            "left",
        )
    non_clique_edges = edges.where(
        ~clique_sets_overlap("src_cliques", "dst_cliques").eqNullSafe(True)
    )
    plain_edges = publish(non_clique_edges.select("src", "dst"), f"{scratch_dir}/plain")
    cohort_edges = publish(
        skew_join(
            symmetrize_edges(plain_edges), members.withColumnRenamed("id", "dst"), "dst"
        ),
        f"{scratch_dir}/spokes",
    )
    counts_by_case = run_concurrently(
        edges.sparkSession,
        lambda: _count_with_three_plain_edges(plain_edges, scratch_dir),
        lambda: _count_with_two_plain_edges(cohort_edges),
        lambda: _count_with_one_plain_edge(
            cohort_edges, members, cohorts, f"{scratch_dir}/one-plain"
        ),
        lambda: _count_with_no_plain_edges(members, cohorts, f"{scratch_dir}/no-plain"),
    )
    return [df for partial_counts in counts_by_case for df in partial_counts]


def _count_with_two_plain_edges(cohort_edges: DataFrame) -> list[DataFrame]:
    """Count triangles of ``src`` and two members of a clique, given plain edges with the cohort of ``dst``."""
    cohort_counts = cohort_edges.groupBy("src", "cohort", "cliques").count()
    clique_neighbour_counts = (
        tiled_join(
            cohort_counts.drop("count"),
            cohort_counts.toDF("src", "other", "other_cliques", "count"),
            ["src"],
        )
        .where(clique_sets_overlap("cliques", "other_cliques"))
        .groupBy("src", "cohort")
        .agg(expr("sum(count) - 1 AS mates"))
    )
    wedge_counts = skew_join(cohort_edges, clique_neighbour_counts, ["src", "cohort"])
    return [
        _select_partial_counts(wedge_counts, "src", corners="mates"),
        _select_partial_counts(wedge_counts, "dst", corners="2 * mates"),
    ]


def _count_with_one_plain_edge(
    cohort_edges: DataFrame, members: DataFrame, cohorts: DataFrame, scratch_dir: str
) -> list[DataFrame]:
    """Count triangles formed by a plain base edge and an apex that shares a clique with each endpoint."""
    src_members = members.selectExpr(
        "id AS src", "cliques AS other_cliques", "reach AS other_reach"
    )
    base_edges = publish(
        skew_join(cohort_edges.where("src < dst"), src_members, "src"),
        f"{scratch_dir}/bases",
    )
    # Inclusion-exclusion: an apex that overlaps one endpoint also overlaps the union, so it counts only if it overlaps both.
    signed_weights = base_edges.withColumn(
        "either", union_clique_sets("cliques", "other_cliques")
    ).selectExpr(
        "stack(3, cliques, 1, other_cliques, 1, either, -1) AS (cliques, weight)"
    )
    apex_counts = skew_join(
        members.drop("reach"),
        compute_overlap_weights(cohorts, signed_weights, f"{scratch_dir}/apexes"),
        "cliques",
    )
    base_counts = _with_common_clique_neighbours(
        base_edges, ["src", "dst"], cohorts, scratch_dir
    )
    return [
        _select_partial_counts(
            base_counts, "explode(array(src, dst))", corners="2 * common"
        ),
        _select_partial_counts(apex_counts, "id", corners="2 * reach"),
    ]


def _count_with_no_plain_edges(
    members: DataFrame, cohorts: DataFrame, scratch_dir: str
) -> list[DataFrame]:
    """Count each member's clique neighbours and the triangles formed entirely by clique edges."""
    pairs = _with_common_clique_neighbours(
        find_overlapping_cohorts(cohorts),
        ["cohort", "size", "other_cohort", "other_size"],
        cohorts,
        scratch_dir,
    )
    # Subtract 2 because the common reach includes both endpoints, and neither can be the third vertex.
    symmetric_expr = "stack(2, cohort, other_size * (common - 2), other_cohort, size * (common - 2)) AS (cohort, corners)"
    cross_cohort_counts = (
        pairs.selectExpr(symmetric_expr)
        .groupBy("cohort")
        .agg(F.sum("corners").alias("across"))
    )
    corners = "(size - 1) * (reach - 2) + coalesce(across, 0)"
    return [
        _select_partial_counts(
            skew_join(members, cross_cohort_counts, "cohort", "left"),
            "id",
            neighbours="reach - 1",
            corners=corners,
        )
    ]


def _with_common_clique_neighbours(
    pairs: DataFrame, columns: list[str], cohorts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each pair's ``columns`` plus ``common``, the number of vertices covered by both of its clique sets."""
    clique_union = union_clique_sets("cliques", "other_cliques").alias("cliques")
    pairs = publish(
        pairs.select(*columns, clique_union, expr("reach + other_reach AS apart")),
        f"{scratch_dir}/links",
    )
    union_reach = compute_overlap_weights(
        pairs, cohorts.selectExpr("cliques", "size AS weight"), f"{scratch_dir}/unions"
    )
    return skew_join(pairs, union_reach, "cliques").selectExpr(
        *columns, "apart - reach AS common"
    )
