"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from racelake.graph.model import Graph, simple_edges
from racelake.operators.joins import skew_join
from racelake.sources.parquet import materialize, publish
from racelake.sources.storage import scratch_folder

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    graph: Graph,
    weight: str | None = None,
    reset_prob: float = 0.15,
    iterations: int = 10,
) -> DataFrame:
    """Return each vertex's ``id`` and PageRank ``score``. Scores start at 1 and the result is scaled to a mean of 1.

    A vertex distributes its score equally among its out-neighbours, or in proportion to the edge column ``weight``,
    which must be positive. Scores of dangling vertices (those with no outgoing edges) are not redistributed.
    """
    spark = graph.vertices.sparkSession
    # Zero-weight self-loops keep every vertex in the aggregation, which saves a second join per iteration.
    self_loops = graph.vertices.selectExpr("id AS src", "id AS dst", "0D AS share")
    new_score = (
        reset_prob + (1 - reset_prob) * F.sum(col("score") * col("share"))
    ).alias("score")
    with scratch_folder(spark, "pagerank") as work_dir:
        transitions = publish(
            _normalize_edge_weights(graph.edges, weight).unionByName(self_loops),
            f"{work_dir}/shares",
        )
        scores = graph.vertices.selectExpr("id", "1D AS score")
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                scores = publish(scores, f"{work_dir}/scores-{iteration}")
            contributions = skew_join(transitions, scores.toDF("src", "score"), "src")
            scores = contributions.groupBy("dst").agg(new_score).toDF("id", "score")
        scores = materialize(scores)
    return scores.withColumn("score", col("score") / scores.agg(avg("score")).scalar())


def _normalize_edge_weights(edges: DataFrame, weight: str | None) -> DataFrame:
    """Compute each edge's ``share`` of its source vertex's total outgoing weight."""
    if weight is None:
        edges = simple_edges(edges).withColumn("weight", lit(1))
        weight = "weight"
    totals = edges.groupBy("src").agg(F.sum(weight).alias("_total"))
    return skew_join(edges, totals, "src").select(
        "src", "dst", (col(weight) / col("_total")).alias("share")
    )
