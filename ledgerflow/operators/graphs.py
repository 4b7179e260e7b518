"""Walks over graphs held as tables of links, as repeated joins.

Every pass is written to the shared work folder, which keeps plans short and
lets a lost executor's work be read again instead of computed again. Links of a
busy node stay spread: they are only ever joined with one row per node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def _some(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, end, steps) from links (node, next), at most one for each node and without cycles.

    ``end`` is the last node of the chain that starts with the link. Each pass
    doubles the steps taken, so a chain of a million links takes twenty.
    """
    ends = materialize(links.select("node", F.col("next").alias("end"), F.lit(1).alias("steps"),
                                    F.lit(True).alias("moved")), "chains")
    while _some(ends.filter("moved")):
        # Only chains that still moved in the last pass can go on.
        further = ends.select(F.col("node").alias("end"), F.col("end").alias("last"), F.col("steps").alias("more"))
        moving = ends.filter("moved").join(further, "end", "left").select(
            "node", F.coalesce("last", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("last").isNotNull().alias("moved"))
        ends = materialize(ends.filter("not moved").unionByName(moving), "chains")
    return ends.select("node", "end", "steps")


def first_arrivals(moves: DataFrame, source: Column) -> DataFrame:
    """(node, time, hops) for every node that moves (sender, receiver, time) lead to from a source.

    Each move of a chain is later than the one before. ``time`` is the earliest
    arrival and ``hops`` the fewest moves, which may belong to different chains: pass
    h knows the earliest arrival by at most h moves, and a node that it reaches
    first has no shorter chain. Only nodes reached earlier than before are followed.
    """
    moves = materialize(moves.filter(F.col("receiver") != source).select("sender", "receiver", "time").distinct(), "moves")
    start = moves.filter(F.col("sender") == source)
    hops = 1
    reached = materialize(start.groupBy(F.col("receiver").alias("node")).agg(
        F.min("time").alias("time"), F.lit(hops).alias("hops"), F.lit(True).alias("earlier")), "arrivals")
    while _some(reached.filter("earlier")):
        hops += 1
        since = reached.filter("earlier").select(F.col("node").alias("sender"), F.col("time").alias("since"))
        found = moves.join(since, "sender").filter("time > since").groupBy(F.col("receiver").alias("node")).agg(
            F.min("time").alias("found"))
        reached = materialize(reached.join(found, "node", "full").select(
            "node", F.least("time", "found").alias("time"), F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.coalesce(F.col("found") < F.col("time"), F.col("time").isNull()).alias("earlier")), "arrivals")
    return reached.select("node", "time", "hops")


def _spread_labels(links: DataFrame, graph: list[str]) -> DataFrame:
    """(node, above, below): the least node that leads to each node, and the least it leads to.

    A pass carries labels over one link and then takes the label's own label,
    which shortens long ways.
    """
    ends = [links.select(*graph, F.col(c).alias("node")) for c in ("sender", "receiver")]
    labels = materialize(ends[0].unionByName(ends[1]).distinct().select(
        *graph, "node", F.col("node").alias("above"), F.col("node").alias("below"), F.lit(True).alias("moved")), "labels")
    while _some(labels.filter("moved")):
        known = labels.select(*graph, "node", "above", "below")
        # The links carry a sender's label down and a receiver's label up.
        down = links.join(known.withColumnRenamed("node", "sender"), [*graph, "sender"]).select(
            *graph, F.col("receiver").alias("node"), "above", F.lit(None).cast("decimal(20,0)").alias("below"))
        up = links.join(known.withColumnRenamed("node", "receiver"), [*graph, "receiver"]).select(
            *graph, F.col("sender").alias("node"), F.lit(None).cast("decimal(20,0)").alias("above"), "below")
        carried = reduce(DataFrame.unionByName, [known, down, up]).groupBy(*graph, "node").agg(
            F.min("above").alias("above"), F.min("below").alias("below"))
        for side in ("above", "below"):
            own = known.select(*graph, F.col("node").alias(side), F.col(side).alias("next"))
            carried = carried.join(own, [*graph, side], "left").withColumn(side, F.least(side, "next")).drop("next")
        before = known.select(*graph, "node", F.col("above").alias("a"), F.col("below").alias("b"))
        labels = materialize(carried.join(before, [*graph, "node"]).select(
            *graph, "node", "above", "below", F.expr("above < a or below < b").alias("moved")), "labels")
    return labels.select(*graph, "node", "above", "below")


def strong_components(links: DataFrame, graph: list[str]) -> DataFrame:
    """(*graph, node, component): nodes that lead to each other, named by the least of them.

    ``links`` (*graph, sender, receiver) holds many separate graphs, told apart by
    the columns in ``graph``; nodes are account numbers. Nodes in no cycle have no row. The least node
    that leads to a node and the least that it leads to are the same for
    all nodes of a component. Where both are one node, the component is known;
    links between nodes that differ in them lie in no component. The rest is
    labelled again without the nodes that are settled.
    """
    found = None
    links = materialize(links.filter("sender <> receiver").select(*graph, "sender", "receiver").distinct(), "links")
    while True:
        # Nodes that only send or only receive are in no cycle.
        for one, other in (("sender", "receiver"), ("receiver", "sender")):
            links = links.join(links.select(*graph, F.col(other).alias(one)).distinct(), [*graph, one], "left_semi")
        links = materialize(links, "links")
        if not _some(links):
            break
        labels = materialize(_spread_labels(links, graph), "labels")
        settled = labels.filter("above = below").select(*graph, "node", F.col("above").alias("component"))
        found = settled if found is None else found.unionByName(settled)
        open_ = labels.filter("above <> below")
        for side in ("sender", "receiver"):
            links = links.join(open_.select(*graph, F.col("node").alias(side), F.struct("above", "below").alias(f"{side}_label")),
                               [*graph, side])
        links = links.filter("sender_label = receiver_label").select(*graph, "sender", "receiver")
    if found is None:
        return links.select(*graph, F.col("sender").alias("node"), F.col("receiver").alias("component"))
    # A settled node without a cycle is a component of its own.
    several = found.groupBy(*graph, "component").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return found.join(several, [*graph, "component"], "left_semi").select(*graph, "node", "component")
