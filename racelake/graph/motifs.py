"""Subgraph pattern matching with required and forbidden edges.

Matches are extended one vertex at a time, as in Ammar et al., "Distributed evaluation of subgraph queries using
worst-case optimal low-memory dataflows" (2018). When several edges constrain the next vertex, each partial match
expands along the edge with the fewest candidates and uses the others as filters. The neighbours of a high-degree
vertex are therefore enumerated only when the pattern offers no alternative.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, count, least, lit

from racelake.concurrency import parallel_map
from racelake.graph.model import Graph
from racelake.operators.joins import skew_join, union_all
from racelake.operators.pairs import tiled_join
from racelake.sources.parquet import materialize

ANY_VERTEX = "_"

_EDGE = re.compile(
    r"(?P<no>no\s|!)?\s*\(?(?P<src>\w*)\)?\s*-(?:\[(?P<name>\w*)\]-)?>\s*\(?(?P<dst>\w*)\)?",
    re.ASCII,
)


@dataclass(frozen=True)
class PatternEdge:
    """An edge between two pattern variables. It must be absent if ``forbidden``, and present otherwise."""

    src: str
    dst: str
    name: str | None = None
    forbidden: bool = False

    @property
    def letters(self) -> list[str]:
        return [
            variable
            for variable in dict.fromkeys((self.src, self.dst))
            if variable != ANY_VERTEX
        ]


def find_motifs(
    graph: Graph, pattern: str, where: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Return one row per distinct match, with a vertex id column for each pattern variable.

    A pattern lists edges between variables, such as ``a-[link]->b, d->a, no d->b``; the syntax
    ``(a)-[link]->(b); !(d)-[]->(b)`` is also accepted. Variables bind to distinct vertices, edges outside the pattern
    are ignored, and duplicate edges count once. The wildcard ``_`` matches any vertex. ``where`` maps a variable or
    edge name to a filter on the graph's vertex or edge columns.

    The graph is scanned once per pattern edge, so it should be materialized. Raises ``ValueError`` unless the
    required edges connect all variables, since a disconnected pattern would need a cross join.
    """
    edges = parse_pattern(pattern)
    conditions = where or {}
    variables = list(
        dict.fromkeys(variable for edge in edges for variable in edge.letters)
    )
    if unknown := conditions.keys() - {*variables, *(edge.name for edge in edges)}:
        raise ValueError(
            f"The pattern {pattern!r} has no letter or edge named {', '.join(sorted(unknown))}."
        )
    required = [edge for edge in edges if not edge.forbidden]
    if not required or len(_plan_join_order(required[0], required)) < len(variables):
        raise ValueError(
            f"The required edges of {pattern!r} do not connect all its letters."
        )

    edge_tables = parallel_map(
        graph.edges.sparkSession,
        lambda edge: materialize(_get_edge_endpoints(graph, edge, conditions)),
        edges,
    )
    seed_edge = min(required, key=lambda edge: edge_tables[edge].count())
    matches, pending_edges = edge_tables[seed_edge], [
        edge for edge in edges if edge != seed_edge
    ]
    for variable in _plan_join_order(seed_edge, required):
        if variable not in matches.columns:
            join_edges = [
                edge
                for edge in pending_edges
                if not edge.forbidden
                and _connects_to_bound(edge, variable, matches.columns)
            ]
            matches = _extend_matches(
                materialize(matches),
                variable,
                [edge_tables[edge] for edge in join_edges],
            )
            pending_edges = [edge for edge in pending_edges if edge not in join_edges]
        for edge in [
            edge for edge in pending_edges if set(edge.letters) <= set(matches.columns)
        ]:
            matches = skew_join(
                matches,
                edge_tables[edge],
                edge.letters,
                "left_anti" if edge.forbidden else "left_semi",
            )
            pending_edges.remove(edge)
    return matches.select(variables)


def parse_pattern(pattern: str) -> list[PatternEdge]:
    """Parse a pattern into distinct edges, in order. Raises ``ValueError`` if one is malformed or has no variable."""
    edges = []
    for clause in map(str.strip, re.split("[,;]", pattern)):
        match = _EDGE.fullmatch(clause)
        endpoints = (
            [match[endpoint] or ANY_VERTEX for endpoint in ("src", "dst")]
            if match
            else []
        )
        if not set(endpoints) - {ANY_VERTEX}:
            raise ValueError(
                f"{clause!r} is not an edge like 'a->b', 'a-[name]->b' or 'no a->b'."
            )
        edges.append(PatternEdge(*endpoints, match["name"] or None, bool(match["no"])))
    return list(dict.fromkeys(edges))


def _connects_to_bound(
    edge: PatternEdge, variable: str, bound_variables: Sequence[str]
) -> bool:
    return variable in edge.letters and not set(edge.letters).isdisjoint(
        bound_variables
    )


def _plan_join_order(
    seed_edge: PatternEdge, required: Sequence[PatternEdge]
) -> list[str]:
    """Order the variables reachable from ``seed_edge``, greedily picking the one constrained by the most edges."""
    order = seed_edge.letters
    while candidates := [
        var
        for edge in required
        for var in edge.letters
        if var not in order and _connects_to_bound(edge, var, order)
    ]:
        order.append(max(candidates, key=candidates.count))
    return order


def _get_edge_endpoints(
    graph: Graph, edge: PatternEdge, conditions: Mapping[str, Column | str]
) -> DataFrame:
    """Return the distinct endpoints of the graph edges matching a pattern edge, with one column per variable."""
    matching_edges = graph.edges.where(conditions.get(edge.name, "true"))
    if ANY_VERTEX not in (edge.src, edge.dst):
        matching_edges = matching_edges.where(
            "src = dst" if edge.src == edge.dst else "src <> dst"
        )
    endpoints = matching_edges.select(
        *(col("src" if var == edge.src else "dst").alias(var) for var in edge.letters)
    ).distinct()
    for variable in edge.letters:
        if variable in conditions:
            allowed_ids = graph.vertices.where(conditions[variable]).select(
                col("id").alias(variable)
            )
            endpoints = skew_join(endpoints, allowed_ids, variable, "left_semi")
    return endpoints


def _extend_matches(
    matches: DataFrame, variable: str, edge_tables: Sequence[DataFrame]
) -> DataFrame:
    """Extend each partial match by binding ``variable`` to every unused vertex that satisfies all edge tables."""
    join_keys = [table.drop(variable).columns[0] for table in edge_tables]
    partial_matches, best_index = matches, lit(0)
    if len(edge_tables) > 1:
        degree_columns = [f"_size_{index}" for index in range(len(edge_tables))]
        for table, join_key, degree_column in zip(
            edge_tables, join_keys, degree_columns
        ):
            partial_matches = skew_join(
                partial_matches,
                table.groupBy(join_key).agg(count("*").alias(degree_column)),
                join_key,
            )
        partial_matches = materialize(partial_matches)
        best_index = (
            array_position(array(*degree_columns), least(*degree_columns)).cast("int")
            - 1
        )
    keyed_matches = partial_matches.select(
        *matches.columns,
        best_index.alias("_way"),
        array(*join_keys)[best_index].alias("_origin"),
    )
    candidates = union_all(
        table.select(lit(index).alias("_way"), col(join_key).alias("_origin"), variable)
        for index, (table, join_key) in enumerate(zip(edge_tables, join_keys))
    )
    extended = tiled_join(keyed_matches, candidates, ["_way", "_origin"]).drop(
        "_way", "_origin"
    )
    for table in edge_tables if len(edge_tables) > 1 else ():
        extended = skew_join(extended, table, table.columns, "left_semi")
    return extended.where(~col(variable).isin(*map(col, matches.columns)))
