"""Tests for motif search, checked against brute-force assignment of vertices to pattern variables."""

import random
from itertools import permutations

import pytest

from racelake.graph import motifs
from racelake.graph.model import Graph
from racelake.graph.motifs import PatternEdge, find_motifs, parse_pattern
from racelake.session import overriding
from tests.support import LARGE_DATA_CONF, make_df, rows

NUM_VERTICES = 12
_rng = random.Random(3)
# Covers self-loops, duplicate edges, bidirectional edges, null kinds, a sink vertex and an isolated vertex.
EDGES = [
    (_rng.randrange(10), _rng.randrange(11), _rng.choice(["red", "blue", None]))
    for _ in range(55)
]


@pytest.fixture(scope="module")
def graph(spark):
    vertices_df = make_df(
        spark,
        "id bigint, odd boolean",
        [(vertex, vertex % 2 == 1) for vertex in range(NUM_VERTICES)],
    )
    return Graph(
        vertices_df, make_df(spark, "src bigint, dst bigint, kind string", EDGES)
    )


def brute_force_matches(pattern, variables):
    """Enumerate all matches of the pattern where vertex ``a`` is odd and edge ``e`` is red."""

    def is_satisfied(pattern_edge, match):
        candidate_edges = (
            edge for edge in EDGES if pattern_edge.name != "e" or edge[2] == "red"
        )
        exists = any(
            match.get(pattern_edge.src, src) == src
            and match.get(pattern_edge.dst, dst) == dst
            for src, dst, _ in candidate_edges
        )
        return exists != pattern_edge.forbidden

    edges = parse_pattern(pattern)
    candidates = (
        dict(zip(variables, vertices))
        for vertices in permutations(range(NUM_VERTICES), len(variables))
    )
    return [
        tuple(match.values())
        for match in candidates
        if match["a"] % 2 and all(is_satisfied(edge, match) for edge in edges)
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        "a-[e]->b, b->c, c->a, no b->a",
        "a->b, b->c, d->a, d-[e]->b, d->c",
        "a->b, a->c, b->d, c->d, no a-[e]->d",
        "a->a, a-[e]->b, a->b, no b->b",
        "a->b, no b-[e]->_, _->a",
    ],
    ids=["cycle", "three edges to one letter", "diamond", "loops", "any vertex"],
)
def test_find_motifs_matches_brute_force(spark, graph, pattern):
    with overriding(spark, LARGE_DATA_CONF):
        matches_df = find_motifs(graph, pattern, {"a": "odd", "e": "kind = 'red'"})
        assert (
            rows(matches_df) == brute_force_matches(pattern, matches_df.columns) != []
        )


def test_hub_vertex_does_not_cause_join_explosion(spark, monkeypatch):
    join_outputs = []
    original_join = motifs.tiled_join
    monkeypatch.setattr(
        motifs,
        "tiled_join",
        lambda *args: join_outputs.append(original_join(*args)) or join_outputs[-1],
    )
    hub_edges_df = spark.range(1, 20_001).selectExpr(
        "inline(array((id AS src, 0L AS dst), (0L AS src, id AS dst)))"
    )
    hub_graph = Graph(
        spark.range(20_001),
        hub_edges_df.union(make_df(spark, "src bigint, dst bigint", [(1, 2)])),
    )
    assert rows(find_motifs(hub_graph, "a->b, b->c, c->a")) == [
        (0, 1, 2),
        (1, 2, 0),
        (2, 0, 1),
    ]
    assert sum(df.count() for df in join_outputs) < 50_000


def test_shorthand_and_graphframes_syntax_parse_identically():
    expected = [
        PatternEdge("note", "b", "link"),
        PatternEdge("b", "_", None, forbidden=True),
    ]
    assert (
        parse_pattern(" note -[link]-> b, no b->_")
        == parse_pattern("(note)-[link]->(b); !(b)-[]->()")
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "where", "complaint"),
    [
        ("a->b, c->d", {}, "do not connect"),
        ("a->b, no b->c", {}, "do not connect"),
        ("no a->b", {}, "do not connect"),
        ("a<-b", {}, "not an edge"),
        ("_->_", {}, "not an edge"),
        ("a->b", {"c": "odd"}, "no letter or edge named c"),
    ],
)
def test_rejects_invalid_pattern(graph, pattern, where, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_motifs(graph, pattern, where)
