"""Connected components of a large graph by repeated contraction.

Every round hooks each node to the neighbour (or itself) with the smallest
rank, where ranks are a fresh hash of the node per round, and replaces the
edges by edges between the chosen nodes. Random ranks shrink paths and stars
alike by a constant share per round, so the number of rounds grows with the
logarithm of the longest path. Edges and choices stay in tables; the driver
only learns whether edges are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)``: one row ``(node, label)`` per node that has an edge.

    Two nodes get the same label exactly when a path joins them; the label is
    one node of the component. Self-loops and repeated edges are allowed. A
    graph without edges gives an empty table.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    hooks = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(hooks)), F.col(c)).alias("rank"), F.col(c).alias("node"))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
        hook = written(best.select("node", F.least("best", rank("node"))["node"].alias("label")), "hooks")
        hooks.append(hook)
        edges = written(
            edges.join(hook.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
            .join(hook.select(F.col("node").alias("b"), F.col("label").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = hooks[-1]
    for hook in reversed(hooks[:-1]):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = hook.join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return labels
