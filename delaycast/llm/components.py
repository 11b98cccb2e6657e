"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import keep


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours under the smallest of them."""
    down = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    least = down.groupBy("node").agg(F.min("root").alias("least"))
    moved = down.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of a link table to the smallest node that it can reach.

    ``links`` has two columns of one integer type; repeated links and links of
    a node to itself or to null change nothing.  Returns ``node, root`` for
    every node that is not itself a root.  Each pass is a written table of at
    most as many rows as there are links; nothing is collected.
    """
    links = links.toDF("node", "root").where("node <> root")
    before = None
    while True:
        links = keep(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
