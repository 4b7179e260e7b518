"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Every step is
    an aggregation and a join on the node, so no node's neighbours are
    collected, and paths shorten by half or more. Each pass is written to the
    shared work folder, which keeps the plan short.
    """
    links = links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        links = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        links = links.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                              F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link")
        ).select("link.*").filter("node <> to").distinct()
        links = materialize(links, "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.select("node", F.col("to").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
