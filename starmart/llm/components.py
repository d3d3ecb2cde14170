"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b`` of one type) with the smallest node it reaches.

    Returns ``node`` and ``root``.  Every round hooks each node to its smallest neighbour, shortens
    the chains that this makes and contracts the graph to the nodes hooked to; the edges that are
    left join two different contracted nodes.  The number of rounds grows with the logarithm of the
    largest component.  Minima are taken before the shuffle, so a node with very many edges does not
    gather them in one task.  Edges with a null end are ignored; an edge from a node to itself only
    names the node.
    """
    edges = scratch.store(edges.select("a", "b").dropna())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = scratch.store(nodes.withColumn("root", F.col("node")))
    edges = _contracted(edges, scratch)
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        hooks = both.groupBy("node").agg(F.min("other").alias("other"))
        hooks = hooks.select("node", F.least("node", "other").alias("root"))
        hooks = scratch.store(hooks)
        short = scratch.store(_follow(_follow(hooks, "root", hooks), "root", hooks))
        new_labels = scratch.store(_follow(labels, "root", short))
        new_edges = _contracted(_follow(_follow(edges, "a", short), "b", short), scratch)
        for old in (hooks, short, labels, edges):
            scratch.drop(old)
        labels, edges = new_labels, new_edges
    return labels


def _contracted(edges: DataFrame, scratch: Scratch) -> DataFrame:
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return scratch.store(ordered.where("a < b").distinct())


def _follow(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace the node in ``column`` by the node it is hooked to, if any."""
    to = hooks.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    joined = df.join(to, df[column] == to["_from"], "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*df.columns)
