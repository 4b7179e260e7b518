"""Training shards that each hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled by
a seeded hash and ranked; a row's fractional rank (its rank over the size of
its source) is its place in the corpus, so every stretch of the sorted corpus
holds each source in proportion. The sorted corpus is cut into shards of equal
row counts.

Hash and fractional rank are both spread evenly over [0, 1), so a fixed grid of
cells splits any source, however large, into even groups: ranks are taken
inside a cell and shifted by the sizes of the cells before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT = 2 ** 32


def _before(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)


def interleave(docs: DataFrame, shards: int = 16, seed: int = 7, cells: int | None = None) -> DataFrame:
    """Give every row of (doc_id, text, source) its shard and its slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot. Shard sizes in rows differ by at most one; slots count from 0
    without gaps. A null text has size 1 and the checksum of an empty one; rows
    with a null source form one stratum with those of an empty source. Repeated
    rows are kept, each with its own slot. ``cells`` is the number of groups a
    source is ranked in (four for each shuffle partition by default).
    """
    spark = docs.sparkSession
    cells = cells or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    ).withColumn("cell", F.pmod(F.col("draw"), F.lit(cells)).cast("int"))

    sizes = keyed.groupBy("stratum", "cell").agg(F.count(F.lit(1)).alias("rows")).select(
        "stratum", "cell",
        F.coalesce(F.sum("rows").over(_before("stratum")), F.lit(0)).alias("ranked_before"),
        F.sum("rows").over(Window.partitionBy("stratum")).alias("stratum_rows"))
    in_cell = Window.partitionBy("stratum", "cell").orderBy("draw", "doc_id", "text_crc32", "size")
    # Each source starts at its own offset within a step, so that sources of a few rows spread out too.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("stratum")), F.lit(_UNIT)) / _UNIT
    placed = keyed.withColumn("in_cell", F.row_number().over(in_cell)).join(sizes, ["stratum", "cell"]).select(
        "doc_id", "size", "text_crc32", "draw", "stratum",
        ((F.col("ranked_before") + F.col("in_cell") - offset) / F.col("stratum_rows")).alias("place"),
    ).withColumn("cell", F.least(F.floor(F.col("place") * cells), F.lit(cells - 1)).cast("int"))

    totals = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).select(
        "cell",
        F.coalesce(F.sum("rows").over(_before()), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    in_order = Window.partitionBy("cell").orderBy("place", "stratum", "draw", "doc_id", "text_crc32", "size")
    positioned = placed.withColumn("in_order", F.row_number().over(in_order)).join(
        F.broadcast(totals), "cell").withColumn("position", F.col("before") + F.col("in_order") - 1)
    shard = f"position * {shards} div total"
    return positioned.select(
        "doc_id", "size", "text_crc32", F.expr(shard).cast("int").alias("shard"),
        # The first position of a shard is the least p with p * shards div total = shard.
        F.expr(f"position - (({shard}) * total + {shards - 1}) div {shards}").alias("slot"))

