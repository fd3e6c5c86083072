"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from clareira.execution import Materializer, materialize
from clareira.operators.keyed import skew_safe_join


def connected_components(
    edges: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, the minimum node of its component.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the
    longest path, no iteration adds edges, and each step is an aggregation and a skew-safe join, so
    high-degree nodes are not a bottleneck. Each iteration is materialised with ``keep``.
    """
    directed_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_edges = keep(directed_edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(current_edges):
        current_edges = keep(_small_star(_large_star(current_edges)))
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _min_neighbours(edges), ["node"])
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root points to another node."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        count_if(col("role") == "node").alias("upward"), count("*").alias("edges")
    )
    return degrees.filter((col("upward") > 0) & (col("edges") > 1)).isEmpty()
