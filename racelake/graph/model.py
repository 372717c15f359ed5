"""The property graph model shared by all graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, struct

from racelake.concurrency import parallel_map
from racelake.sources.parquet import publish


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` with a unique ``id``, and ``edges`` whose ``src`` and ``dst`` reference those ids."""

    vertices: DataFrame
    edges: DataFrame

    def publish(self, folder: str) -> "Graph":
        """Overwrite the ``vertices`` and ``edges`` tables in ``folder`` and return a graph backed by them."""
        spark = self.vertices.sparkSession
        tables = {"vertices": self.vertices, "edges": self.edges}
        return Graph(
            **parallel_map(
                spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables
            )
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan of the input."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(directions),
        *(column for column in edges.columns if column not in ("src", "dst")),
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct (``src``, ``dst``) pairs, excluding self-loops."""
    return edges.where(col("src") != col("dst")).select("src", "dst").distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with the smaller id as ``src``, excluding self-loops."""
    return simple_edges(
        edges.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
    )
