"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymetrics.session import with_checkpoints


def _star(edges: DataFrame) -> DataFrame:
    """The edges (node, other), each with the smallest neighbour of ``node``, or itself if that is smaller."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for links given as (node, other) in either order.

    Turns every component into a star around its smallest node by linking neighbours to the
    smallest node seen, larger neighbours and smaller ones in turn; the number of turns grows with
    the logarithm of the graph.  Each turn is written to the checkpoint folder, so that a lost
    executor costs one turn at most.  Returns (node, root) for every node that has a link to another.
    """
    with_checkpoints(edges.sparkSession)
    links = edges.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.withColumnRenamed("other", "root")
        before = state
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _star(larger)
        links = (
            smaller.select("node", F.col("least").alias("other"))
            .unionAll(smaller.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct().checkpoint()
        )
