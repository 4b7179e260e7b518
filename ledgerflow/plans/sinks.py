"""Writers for the stored tables.

Parquet files are immutable, so updates become new snapshots or
partition overwrites: a day of the transfer table is replaced as a unit,
and dimensions are written to a new folder built from the old one plus the
changes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import ACTION_KEY
from ledgerflow.operators.ordering import range_of, split_points

# Ranges of a column that a lookup layout tells apart, as a power of two.
LOOKUP_BITS = 6


def write_transfers(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write transfers into one folder per day (``day=YYYY-MM-DD``).

    Rows are clustered by day and block before writing, so each task writes few
    files and a busy day is split over tasks;
    with ``mode='overwrite'`` and dynamic partition overwrite only the days
    present in df are replaced.
    """
    (df.repartitionByRange("day", "block_num").sortWithinPartitions("day", "block_num")
       .write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").parquet(path))


def replace_days(spark: SparkSession, rollup: DataFrame, days: list, path: str) -> None:
    """Replace the rollup rows of the given days, clearing days that became empty.

    Days with new rows are overwritten dynamically; days that now have no
    rows get a static partition overwrite with an empty insert.
    """
    if not days:
        return
    present = {r["day"] for r in rollup.select("day").distinct().collect()}
    if present:
        (rollup.filter(F.col("day").isin(list(present))).repartitionByRange("day", "contract")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))
    empty_days = [d for d in days if d not in present]
    for day in empty_days:
        folder = os.path.join(path, f"day={day.isoformat()}")
        spark.createDataFrame([], rollup.drop("day").schema).write.mode("overwrite").parquet(folder)


def append_new_actions(current: DataFrame, batch: DataFrame, key=tuple(ACTION_KEY)) -> DataFrame:
    """Rows of batch whose key is not in current, once per key, added to current."""
    key = list(key)
    fresh = batch.dropDuplicates(key).join(current.select(*key), key, "left_anti")
    return current.unionByName(fresh)


def lookup_code(df: DataFrame, columns: list[str], bits: int = LOOKUP_BITS) -> Column:
    """A number whose order keeps rows together that are alike in all the columns (a Z-order curve).

    Each column is ranked by ``2 ** bits`` sampled ranges of about equal size, and the
    bits of the ranks are taken in turn. A value that fills several ranges takes the middle one.
    """
    ranges, ranks = 2 ** bits, []
    for column in columns:
        points = split_points(df, F.col(column), ranges, distinct=False)
        under, upto = (range_of(points, F.col(column), ranges, below) for below in (True, False))
        ranks.append(F.shiftright(under + upto, 1))
    code = F.lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for rank in ranks:
            code = F.shiftleft(code, 1).bitwiseOR(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("bigint"))
    return code


def cluster_for_lookup(df: DataFrame, path: str, columns: str | list[str], filtered: list[str] | None = None,
                       files: int | None = None) -> None:
    """Lay a table out once for point lookups on a column, or on any of several.

    Rows are written in the order of ``lookup_code``, so each file covers a narrow
    range of every column and Parquet min/max statistics skip most files, whichever column is
    looked up. Columns in ``filtered``, whose values are random, get Bloom filters,
    which skip row groups. A key with most of the rows fills many files.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [columns] if isinstance(columns, str) else columns
    coded = df.withColumn("_code", lookup_code(df, columns))
    writer = coded.repartitionByRange(n, "_code", "block_num").sortWithinPartitions("_code").drop("_code").write.mode("overwrite")
    for column in [*columns, *(filtered or [])]:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.option("parquet.bloom.filter.expected.ndv", "1000000").parquet(path)
