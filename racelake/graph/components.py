"""Connected components by hooking and shortcutting.

The algorithm belongs to the family described in Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components" (2019). Each iteration rewires edges towards smaller ids and never adds any, so a long chain converges
in about log(length) iterations, whereas label propagation needs one per edge.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from racelake.graph.model import Graph, undirected_edges
from racelake.operators.joins import shuffle_join
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import scratch_folder


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``id`` and ``component``: the smallest id it is connected to, ignoring edge direction.

    There is no iteration limit. The loop ends when no edge changes, leaving each component a star centred on that id.
    """
    with scratch_folder(graph.vertices.sparkSession, "components") as work_dir:
        edges = publish(undirected_edges(graph.edges), f"{work_dir}/pass-0")
        for iteration in count(1):
            edges = publish(_shortcut_edges(edges), f"{work_dir}/pass-{iteration}")
            if edges.where("moved").isEmpty():
                break
        labelled = graph.vertices.join(
            edges.selectExpr("dst AS id", "src AS centre"), "id", "left"
        )
        return materialize(
            labelled.selectExpr("id", "coalesce(centre, id) AS component")
        )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration of hooking and shortcutting on edges with ``src < dst``.

    A vertex's parent is its smallest neighbour with a lower id. The edge to the parent is rewired to the grandparent.
    Every other edge is rewired to the parents of its endpoints. Both operations preserve connectivity.
    """
    parents = edges.groupBy("dst").agg(F.min("src"))
    for endpoint in ("src", "dst"):
        edges = shuffle_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), endpoint, "left"
        )
    rewired = edges.selectExpr(
        "coalesce(src_parent, src) AS one_end",
        "if(src = dst_parent, dst, dst_parent) AS other_end",
        "src_parent IS NOT NULL OR src <> dst_parent AS moved",
    )
    return (
        rewired.where("one_end <> other_end")
        .selectExpr(
            "least(one_end, other_end) AS src",
            "greatest(one_end, other_end) AS dst",
            "moved",
        )
        .groupBy("src", "dst")
        .agg(bool_or("moved").alias("moved"))
    )
