"""Ingest batch log: per-step rates and the most recent entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_ENTRIES = 100


def ingest_report(log: DataFrame) -> DataFrame:
    seconds = (F.unix_micros(F.col("ended").cast("timestamp"))
               - F.unix_micros(F.col("started").cast("timestamp"))) / 1e6
    download = F.col("kind") == "download"
    ok_download = download & F.col("error").isNull()
    cursor = log.agg(F.max(F.when(ok_download, F.col("from_block") + F.col("n")))).scalar()
    return log.select(
        "seq", "kind", seconds.cast("double").alias("seconds"), "from_block",
        F.when(download, F.col("from_block") + F.col("n")).alias("to_block"),
        F.when((seconds != 0) & F.col("error").isNull(), F.col("n") / seconds).cast("double").alias("per_second"),
        "error", cursor.alias("cursor"),
    )


def recent_batches(log: DataFrame, k: int = RECENT_ENTRIES) -> DataFrame:
    top = log.orderBy(F.col("seq").desc()).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy("seq")).cast("int").alias("position"),
                      "seq", "kind", F.col("started").cast("timestamp_ntz").alias("started"),
                      F.col("ended").cast("timestamp_ntz").alias("ended"), "from_block", "n", "error")
