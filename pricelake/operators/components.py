"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count grows with the logarithm of a component's size rather than with its diameter.
No step collects adjacency lists: each is a min aggregation per node followed by a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.runtime import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    src, dst = edges.columns
    # Direct every edge from its larger node to its smaller one.
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    directed_edges = checkpoint(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) as root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    # Spark only applies skew join optimization if neither side comes directly from an aggregate.
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("ends")
    )
    return degrees.filter("points = 1 and ends > 1").isEmpty()
