"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapatlas.storage import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from edges ``a`` and ``b``.

    Nodes without an edge to another are left out. In each round every node links its larger
    neighbours, then its smaller ones, to the smallest of them, until all links lead straight
    to the smallest node. Minima are combined before they are shuffled, so a node may have
    any number of neighbours. Each round is written to the shared folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    links = stage_table(links, "links")
    while True:
        both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node")
        closer = small.select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to").unionAll(
            least.select("node", F.col("least").alias("to"))).distinct()
        closer = stage_table(closer, "links")
        more = closer.groupBy("node").count().where("count > 1").limit(1).count()
        chained = closer.join(closer.select(F.col("node").alias("to")), "to", "left_semi").limit(1).count()
        links = closer
        if not more and not chained:
            return links.select("node", F.col("to").alias("component"))
