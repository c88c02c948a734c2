"""Connected components of an undirected graph by alternating star contractions.

Every step groups edges by node, keeps only the smallest neighbour and joins
it back by a sort-merge join, so no task and not the driver has to hold the
nodes; a node with very many edges is an ordinary skewed join key that adaptive
execution splits.
Each round is checkpointed to the shared folder, so lost executors cost at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.sources.storage import shared_dir


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest node among ``node`` and all its neighbours."""
    smallest = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return edges.join(smallest.hint("merge"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    linked = _towards_smallest(both).where(F.col("other") > F.col("node"))
    return linked.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _towards_smallest(edges)
    moved = linked.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    kept = linked.select("node", F.col("smallest").alias("other"))
    return moved.unionByName(kept).where(F.col("node") > F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(node, other)``; a component is named for its smallest node.

    Node ids are longs. Loops, repeated edges and edges with a null end are
    ignored; an empty edge list gives an empty result. Nodes without an edge
    do not appear.
    """
    shared_dir(edges.sparkSession)
    current = edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    current = current.distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    members = current.select("node", F.col("other").alias("component"))
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return members.unionByName(roots)
