"""Combine the lineage and career graphs, and search the result for motifs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from racelake.concurrency import parallel_map
from racelake.graph.careers import to_entity_id, vertex_id
from racelake.graph.model import Graph
from racelake.graph.motifs import find_motifs
from racelake.operators.joins import union_all

MOTIF_VARIABLES = "abcd"

_TEAM = "type = 'constructor'"
_DRIVER = "type = 'driver'"


@dataclass(frozen=True)
class MotifSpec:
    """A pattern over ``MOTIF_VARIABLES`` and its conditions. ``once`` filters by id to deduplicate symmetric matches."""

    pattern: str
    where: Mapping[str, str] = field(default_factory=dict)
    once: str = "true"


# Every edge points to a team, so only variables that are never a destination need a type filter.
HERITAGE_MOTIFS = {
    "merger": MotifSpec("a->c, b->c", {"a": _TEAM, "b": _TEAM}, once="a_id < b_id"),
    "revival": MotifSpec("a->b, b->a", once="a_id < b_id"),
    "drove_for_both": MotifSpec("a->b, d->a, d->b", {"d": _DRIVER}),
    "left_behind": MotifSpec(
        "a-[sale]->b, d->a, no d->b",
        {"sale": "relationship = 'acquisition'", "d": _DRIVER},
    ),
    "drove_for_three": MotifSpec("a->b, b->c, d->a, d->b, d->c", {"d": _DRIVER}),
}


def build_heritage_graph(lineage: Graph, careers: Graph) -> Graph:
    """Build a graph of all drivers and teams from lineage (``relationship``) and career (season, points, wins) edges."""
    endpoints = (
        vertex_id("constructor", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    career_edges = careers.edges.drop("driver_id", "constructor_id")
    return Graph(
        careers.vertices,
        lineage.edges.select(*endpoints, "relationship").unionByName(
            career_edges, True
        ),
    )


def find_heritage_motifs(
    heritage: Graph, motifs: Mapping[str, MotifSpec] = HERITAGE_MOTIFS
) -> DataFrame:
    """Return ``pattern_name`` and the entity ids ``a_id`` to ``d_id`` for every match. Unused variables are null."""

    def match_motif(name: str) -> DataFrame:
        spec = motifs[name]
        matches = find_motifs(heritage, spec.pattern, spec.where)
        ids = (
            (
                to_entity_id(var) if var in matches.columns else lit(None).cast("long")
            ).alias(f"{var}_id")
            for var in MOTIF_VARIABLES
        )
        return matches.select(lit(name).alias("pattern_name"), *ids).where(spec.once)

    return union_all(
        parallel_map(heritage.edges.sparkSession, match_motif, motifs).values()
    )
