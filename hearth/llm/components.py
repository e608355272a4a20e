"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.staging import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    With ``larger`` these are the neighbours above the node, else those below it.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    moved = both.join(least, F.col("node") == F.col("of"))
    if larger:
        moved = moved.where(F.col("near") > F.col("node"))
        linked = moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        linked = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("of").alias("a"), F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) pairs to one row per node: node, component (its smallest reachable node).

    Alternates large-star and small-star steps until every component is a star, which
    takes about as many rounds as the logarithm of the longest chain. Nodes without an
    edge to another node are left out; repeated edges do no harm.
    """
    current = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while True:
        following = staged(_stars(_stars(current, larger=True), larger=False), "edges")
        # A star links each outer node to its centre only, and no centre is an outer node.
        outer = following.groupBy("a").count().where("count > 1")
        chained = following.select("b").distinct().join(following.select(F.col("a").alias("b")), "b", "left_semi")
        if outer.isEmpty() and chained.isEmpty():
            centres = following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
        current = following
