"""Shortest paths and two-hop paths."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from racelake.graph.model import Graph, symmetrize_edges, simple_edges
from racelake.operators.joins import shuffle_join, union_all
from racelake.operators.pairs import tiled_join
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import create_session_folder

MAX_HOPS_PER_STEP = 8

_VISITED_KEY = ["to_id", "id"]
_POINTER_COLUMNS = ("next_id", "waypoint")


def all_shortest_paths(graph: Graph) -> DataFrame:
    """Return the minimum ``hops`` from each vertex ``src`` to every other reachable vertex ``dst``.

    Uses path doubling: once all distances up to n are known, any longer shortest path has a prefix of exactly n hops.
    Extending only those prefixes with the known paths doubles n, so the iteration count is logarithmic in the graph's
    diameter. Each iteration writes only newly discovered pairs.
    """
    distances = _AppendOnlyTable(graph.edges.sparkSession, "paths")
    new_paths = distances.add(simple_edges(graph.edges).withColumn("hops", lit(1)))
    depth = 1
    while not (
        prefixes := new_paths.where(col("hops") == depth).selectExpr(
            "src", "dst AS via"
        )
    ).isEmpty():
        paths = distances.read()
        extended = tiled_join(
            prefixes, paths.withColumnRenamed("src", "via"), ["via"]
        ).where("src <> dst")
        shortest = extended.groupBy("src", "dst").agg(
            (F.min("hops") + depth).alias("hops")
        )
        new_paths = distances.add(shortest.join(paths, ["src", "dst"], "left_anti"))
        depth = 2 * depth
    return distances.read()


def distances_from(
    graph: Graph, sources: DataFrame, directed: bool = True, max_hops: int | None = None
) -> DataFrame:
    """Return ``id`` and ``hops`` for every vertex reachable from an ``id`` in ``sources``, using breadth-first search.

    ``hops`` is the distance from the nearest source, and is 0 for the sources themselves. If ``directed`` is false,
    edges are traversed in both directions. ``max_hops`` limits the search depth.
    """
    edges = graph.edges if directed else symmetrize_edges(graph.edges)
    return _breadth_first_search(
        edges,
        sources.select("id").distinct(),
        max_hops,
        lambda frontier, visited_df: frontier,
    ).read()


def route_steps(
    graph: Graph, pairs: DataFrame, directed: bool = True, max_hops: int | None = None
) -> DataFrame:
    """Return one row per vertex ``id`` on the shortest path of each distinct, connected (``from_id``, ``to_id``) pair.

    Each row has a zero-based ``step_no``, the ``previous_id`` and the path's total ``hops``. Ties are broken by the
    smaller id at the first vertex where the paths differ. ``max_hops`` limits the search depth.

    The search runs backwards from each ``to_id`` until all its ``from_id`` vertices are visited. Each vertex stores
    only its smallest next hop and the waypoint where its path exits that search step. Paths are then reconstructed.
    """
    endpoints = materialize(
        pairs.select("to_id", col("from_id").alias("id")).dropna().distinct()
    )

    def filter_active_searches(frontier: DataFrame, visited_df: DataFrame) -> DataFrame:
        pending_targets = (
            shuffle_join(endpoints, visited_df, _VISITED_KEY, "left_anti")
            .select("to_id")
            .distinct()
        )
        return shuffle_join(frontier, pending_targets, "to_id", "left_semi")

    reversed_edges = (
        graph.edges.selectExpr("dst AS src", "src AS dst")
        if directed
        else symmetrize_edges(graph.edges)
    )
    sources = endpoints.selectExpr(
        "to_id", *(f"to_id AS {column}" for column in ("id", *_POINTER_COLUMNS))
    ).distinct()
    visited = _breadth_first_search(
        reversed_edges, sources, max_hops, filter_active_searches
    )
    return _expand_waypoints(_trace_waypoints(visited, endpoints), visited)


def shortest_routes(
    graph: Graph, pairs: DataFrame, directed: bool = True, max_hops: int | None = None
) -> DataFrame:
    """Collect each ``route_steps`` path into ``from_id``, ``to_id``, ``hops`` and a ``route`` including endpoints."""
    route = sort_array(collect_list(struct("step_no", "id")))["id"].alias("route")
    return (
        route_steps(graph, pairs, directed, max_hops)
        .groupBy("from_id", "to_id", "hops")
        .agg(route)
    )


def shortest_path(
    graph: Graph,
    src: object,
    dst: object,
    directed: bool = True,
    max_hops: int | None = None,
) -> DataFrame:
    """Return one row with the minimum ``hops`` from ``src`` to ``dst``, or no rows if there is no such path."""
    pair = graph.vertices.where(col("id") == src).select(
        col("id").alias("from_id"), lit(dst).alias("to_id")
    )
    return shortest_routes(graph, pair, directed, max_hops).select("hops")


def find_two_hop_paths(graph: Graph) -> DataFrame:
    """Return ``first_id``, ``second_id`` and ``third_id`` for every path of three distinct vertices."""
    edges = materialize(simple_edges(graph.edges))
    paths = tiled_join(
        edges.toDF("first_id", "second_id"),
        edges.toDF("second_id", "third_id"),
        ["second_id"],
    )
    return paths.where(col("first_id") != col("third_id")).select(
        "first_id", "second_id", "third_id"
    )


class _AppendOnlyTable:
    """A temporary table in shared storage. Each iteration appends one batch, tracked in ``parts``."""

    def __init__(self, spark: SparkSession, label: str):
        self.parts: list[DataFrame] = []
        self._spark = spark
        self._folder = create_session_folder(spark, label)

    def add(self, df: DataFrame) -> DataFrame:
        self.parts.append(publish(df, f"{self._folder}/part-{len(self.parts)}"))
        return self.parts[-1]

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.parts[-1].schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _hops_in_step(step: int) -> int:
    """Return the hop count of a checkpointed search step, starting at two and doubling up to ``MAX_HOPS_PER_STEP``."""
    return min(2**step, MAX_HOPS_PER_STEP)


def _breadth_first_search(
    edges: DataFrame,
    sources: DataFrame,
    max_hops: int | None,
    prune_frontier: Callable[[DataFrame, DataFrame], DataFrame],
) -> _AppendOnlyTable:
    """Compute ``hops`` to every reachable ``id``. Columns other than ``id`` and the pointers identify each search.

    ``prune_frontier`` takes the frontier and all visited rows, and returns the frontier rows to expand.
    """
    distinct_edges = simple_edges(edges)
    max_depth = math.inf if max_hops is None else max_hops
    self_loops = distinct_edges.selectExpr("dst AS src", "dst", "0 AS cost").distinct()
    transitions = materialize(
        distinct_edges.withColumn("cost", lit(1)).unionByName(self_loops)
    )
    keys = sources.drop(*_POINTER_COLUMNS).columns
    id_type = edges.schema["dst"].dataType
    sources = sources.select(*(col(column).cast(id_type) for column in sources.columns))
    visited = _AppendOnlyTable(edges.sparkSession, "distances")
    latest_batch = visited.add(sources.withColumn("hops", lit(0)))
    depth = 0
    while depth < max_depth:
        visited_df = visited.read()
        frontier = prune_frontier(latest_batch.where(col("hops") == depth), visited_df)
        if frontier.isEmpty():
            break
        step_hops = min(_hops_in_step(len(visited.parts)), max_depth - depth)
        frontier = frontier.withColumn("hops", lit(0))
        for hop in range(step_hops):
            frontier = _expand_frontier(frontier, transitions, keys, hop)
        unvisited = frontier.join(visited_df.hint("merge"), keys, "left_anti")
        latest_batch = visited.add(unvisited.withColumn("hops", col("hops") + depth))
        depth += step_hops
    return visited


def _expand_frontier(
    frontier: DataFrame, transitions: DataFrame, keys: list[str], depth: int
) -> DataFrame:
    """Expand the vertices at ``depth`` within this step by one hop. Zero-cost self-loops keep the rest in the join."""
    updates = {"hops": col("hops") + col("cost")}
    if "next_id" in frontier.columns:
        updates["next_id"] = expr("if(cost = 0, next_id, src)")
        updates["waypoint"] = expr("if(hops = 0, src, waypoint)")
    candidates = shuffle_join(
        transitions, frontier.withColumnRenamed("id", "src"), "src"
    ).where(f"cost = 0 OR hops = {depth}")
    grouped = candidates.withColumns({**updates, "id": col("dst")}).groupBy(keys)
    return grouped.agg(F.min(struct(*updates)).alias("best")).select(*keys, "best.*")


def _trace_waypoints(visited: _AppendOnlyTable, endpoints: DataFrame) -> DataFrame:
    """Find each path's entry vertex per search step, with the remaining hops in ``left``. Each step is joined once."""
    reachable_pairs = visited.read().join(endpoints, _VISITED_KEY, "left_semi")
    reachable_pairs = materialize(
        reachable_pairs.selectExpr("id AS from_id", "to_id", "id", "hops")
    )
    waypoints = _AppendOnlyTable(endpoints.sparkSession, "waypoints")
    for step_df in reversed(visited.parts):
        next_waypoints = [
            previous.selectExpr("from_id", "to_id", "waypoint AS id", "hops")
            for previous in waypoints.parts[-1:]
        ]
        waypoints.add(
            shuffle_join(
                union_all([reachable_pairs, *next_waypoints]),
                step_df.withColumnRenamed("hops", "left"),
                _VISITED_KEY,
            )
        )
    return waypoints.read()


def _expand_waypoints(waypoints: DataFrame, visited: _AppendOnlyTable) -> DataFrame:
    """Reconstruct all path segments between consecutive waypoints in parallel by following next-hop pointers."""
    segments = waypoints.withColumn(
        "leg", expr("if(left = 0, array(id), array(id, next_id))")
    )
    next_hops = visited.read().selectExpr("to_id", "id AS next_id", "next_id AS beyond")
    for _ in range(_hops_in_step(len(visited.parts) - 1) - 1):
        segments = shuffle_join(segments, next_hops, ["to_id", "next_id"]).selectExpr(
            "* EXCEPT (leg, next_id, beyond)",
            "if(next_id = waypoint, leg, array_append(leg, beyond)) AS leg",
            "if(next_id = waypoint, next_id, beyond) AS next_id",
        )
    steps = segments.selectExpr(
        "from_id", "to_id", "hops", "left", "leg", "posexplode(leg) AS (place, id)"
    )
    return steps.where("place > 0 OR left = hops").selectExpr(
        "from_id",
        "to_id",
        "hops",
        "hops - left + place AS step_no",
        "id",
        "get(leg, place - 1) AS previous_id",
    )
