"""Connected components of an edge table, computed by Spark joins.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") hang every node on the smallest node it can
reach.  A step groups edges by node only to take a minimum, which Spark
aggregates before the shuffle, and joins that minimum back, which Spark can
split when one node has very many edges.  No task or driver holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpointed

MAX_STEPS = 200


def _step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every edge turns into another, and equal ones become one.

    Most edges of a dense group soon hang on the same node, so about one edge for
    each node is left.  ``moved`` tells whether an edge changed in either.
    """
    least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    # Large star: what hangs on a node hangs on that node's smallest neighbour instead.
    large = edges.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"), F.col("m").isNotNull().alias("up"))
    # Small star: of a node's smaller neighbours all others hang on the smallest.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("m").alias("b"), (F.col("up") | (F.col("b") != F.col("m"))).alias("moved"))
    return small.groupBy("a", "b").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has the columns ``a`` and ``b`` of any one orderable type.  Edges
    count in both directions; repeated edges, loops and nulls change nothing.
    Nodes without an edge to another node are not listed.
    """
    edges = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    for _ in range(MAX_STEPS):
        edges = checkpointed(_step(edges))
        if edges.filter("moved").isEmpty():
            ends = F.explode(F.array("a", "b")).alias("node")
            return edges.select(ends, F.col("b").alias("component")).distinct()
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")
