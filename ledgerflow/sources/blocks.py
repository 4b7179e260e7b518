"""Block fetches: which fetches are good, typed blocks, and the contiguous frontier.

``block_feed`` holds one row per fetch (snapshot_id, block_num, url,
fetched_at, http_status, body). A fetch is good when the status is 200 and
the body parses as a JSON object whose ``block_num`` equals the row's.
Bodies are parsed once into ``VARIANT``, which keeps objects and strings
apart and reads nested paths without a fixed schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import global_running_max
from ledgerflow.session import materialize

# Blocks per ingest batch when no count is given.
DEFAULT_BLOCK_COUNT = 5000


def spread(feed: DataFrame) -> DataFrame:
    """Spread raw rows over all cores when the scan yields fewer splits than cores.

    Small inputs stored as a few large row groups would otherwise parse in a
    few tasks; a large input already has many splits and is left as it is.
    """
    cores = feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() < cores:
        return feed.repartition(cores)
    return feed


def parsed_fetches(feed: DataFrame) -> DataFrame:
    """Every fetch with ``doc`` (the parsed body, null unless status 200), ``good`` and a ``fetch_key``.

    ``fetch_key`` tells fetches apart even where their ids repeat; it is drawn anew on each
    evaluation, so rows must be stored before it is compared. As it is random, filters on
    ``good`` stay above the parsing, where it is kept, and bodies are parsed once.
    """
    doc = F.when(F.col("http_status") == 200, F.expr("try_parse_json(body)"))
    parsed = feed.select("snapshot_id", "block_num", "fetched_at", "http_status", doc.alias("doc"),
                         F.expr("uuid()").alias("fetch_key"))
    good = F.coalesce(F.expr("try_variant_get(doc, '$.block_num', 'bigint')") == F.col("block_num"),
                      F.lit(False))
    return parsed.withColumn("good", good)


def good_fetches(feed: DataFrame) -> DataFrame:
    """Good fetches with their parsed body, block time and transaction count."""
    return (
        parsed_fetches(feed)
        .filter("good")
        .select(
            "snapshot_id", "block_num", "fetched_at", "doc", "fetch_key",
            F.expr("try_cast(try_variant_get(doc, '$.timestamp', 'string') AS timestamp_ntz)").alias("block_time"),
        )
    )


def fetch_index(feed: DataFrame) -> DataFrame:
    """Key columns of the good fetches, without bodies (small, cheap to keep)."""
    return good_fetches(feed).select(
        "block_num", "snapshot_id", "fetched_at", "block_time",
        F.coalesce(F.expr("array_size(try_variant_get(doc, '$.transactions', 'array<variant>'))"),
                   F.lit(0)).alias("n_transactions"),
    )


def default_cursor(feed: DataFrame) -> int:
    """Smallest block number in the feed minus one (read from Parquet footers)."""
    low = feed.agg(F.min("block_num")).first()[0]
    return (low - 1) if low is not None else 0


def feed_head(feed: DataFrame) -> int | None:
    return feed.agg(F.max("block_num")).first()[0]


def block_scan(feed: DataFrame, after: int | None = None, count: int = DEFAULT_BLOCK_COUNT,
               head: int | None = None) -> DataFrame:
    """Typed blocks after+1 .. min(after+count, head), one row per block.

    Repeated good fetches of a block give one row, from the lowest snapshot_id.
    The block range is a literal filter, so it reaches the Parquet scan.
    """
    if after is None:
        after = default_cursor(feed)
    if head is None:
        head = feed_head(feed)
    last = min(after + count, head) if head is not None else after + count
    window = feed.filter(F.col("block_num").between(after + 1, last))
    return (
        fetch_index(window)
        .groupBy("block_num")
        .agg(F.min_by(F.struct("block_time", "n_transactions", "snapshot_id"), "snapshot_id").alias("b"))
        .select("block_num", "b.block_time", F.col("b.n_transactions").cast("int").alias("n_transactions"),
                "b.snapshot_id")
    )


def frontier_table(block_nums: DataFrame, cursor: int) -> DataFrame:
    """One row (cursor, frontier, missing) from a table of good block numbers.

    frontier is the largest n with every block cursor+1..n present: one less
    than the smallest absent number above the cursor, found by an anti join
    of each present number's successor against the present set. missing
    counts absent numbers between frontier+1 and the largest present one.
    Order and repeats of the input do not matter.
    """
    spark = block_nums.sparkSession
    present = block_nums.filter(F.col("block_num") > cursor).select("block_num").distinct()
    successors = present.select((F.col("block_num") + 1).alias("m")).unionByName(
        spark.range(1).select(F.lit(cursor + 1).cast("bigint").alias("m")))
    first_gap = successors.join(present, successors.m == present.block_num, "left_anti")
    frontier = first_gap.agg((F.min("m") - 1).alias("frontier")).scalar()
    stats = present.agg(
        F.max("block_num").alias("top"),
        F.count_if(F.col("block_num") > frontier).alias("above"),
    )
    missing = F.greatest(F.coalesce(F.col("top") - frontier - F.col("above"), F.lit(0)), F.lit(0))
    return stats.select(
        F.lit(cursor).cast("bigint").alias("cursor"),
        frontier.cast("bigint").alias("frontier"),
        missing.cast("bigint").alias("missing"),
    )


def block_frontier(feed: DataFrame, cursor: int | None = None) -> DataFrame:
    if cursor is None:
        cursor = default_cursor(feed)
    index = fetch_index(feed.filter(F.col("block_num") > cursor))
    return frontier_table(index, cursor)


@dataclass(frozen=True)
class Release:
    """Blocks visible to downstream jobs: (cursor, frontier]."""

    cursor: int
    frontier: int


def frontier_release(feed: DataFrame, cursor: int | None = None) -> DataFrame:
    """Release steps when fetches arrive in (fetched_at, snapshot_id) order.

    Block b becomes visible at the latest first-good-arrival among blocks
    cursor+1..b (a running maximum in block order). Each arrival that is such
    a maximum raises the frontier to the last block it releases. The bodies are
    parsed once: every further step reads the stored first arrivals.
    """
    if cursor is None:
        cursor = default_cursor(feed)
    arrivals = materialize(
        fetch_index(feed.filter(F.col("block_num") > cursor)).groupBy("block_num").agg(
            F.min(F.struct("fetched_at", "snapshot_id")).alias("arrival")), "first-arrivals")
    frontier = frontier_table(arrivals, cursor).first()["frontier"]
    first_good = arrivals.filter(F.col("block_num") <= frontier)
    visible = global_running_max(first_good, ["block_num"], "arrival", "visible_at")
    return visible.groupBy("visible_at").agg(
        F.max("block_num").alias("frontier"),
        F.count("*").alias("released"),
    ).select(F.col("visible_at.snapshot_id").alias("snapshot_id"), "frontier", "released")
