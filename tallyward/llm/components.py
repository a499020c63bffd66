"""Connected components of a link table, by repeatedly pointing nodes at smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.frames import durable


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One pass over ``a, b`` edges with ``a > b``.

    Every node finds the smallest node among itself and its neighbours, and hands it to its larger
    neighbours (``larger``) or to itself and its smaller ones.  Components stay connected.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    met = around.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    if larger:
        moved = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the ``a, b`` links; a component is its smallest node.

    Passes alternate until every node points straight at the smallest one, which takes a number
    of passes that grows with the logarithm of the longest chain.  A node with very many links only adds
    rows to joins that Spark can split.  Links to itself and repeated links change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where(F.col("a") > F.col("b")).distinct()
    state = None
    while True:
        edges = durable(_toward_smallest(_toward_smallest(edges, larger=True), larger=False))
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
