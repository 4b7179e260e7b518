"""Each row beside its successor in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import default_ranges, range_of, split_points


def with_next(df: DataFrame, key: Column, columns: list[str], ties: list[str] | None = None, wrap: bool = False,
              sample: DataFrame | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add, as next_<column>, the ``columns`` of the row that follows by key.

    Rows of equal keys follow each other by the columns in ``ties``. The last
    row has nulls, or with ``wrap`` the values of the first. Keys must not be
    null; df must have no column that starts with an underscore. ``prepare``
    adds further columns after the one shuffle, once for each row. ``sample`` is
    a part of df to choose ranges by, where computing all of it costs much.

    A range of keys starts at a key taken from the table, so the first rows of
    a range are known by their key and also go, as guests, to the end of the
    range before it.
    """
    n = 4 * default_ranges(df)
    points = split_points(df if sample is None else sample, key, n)
    keyed = df.withColumn("_key", key).withColumn("_range", range_of(points, F.col("_key"), n))
    homes = [
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
        F.when(F.get(points, F.col("_range") - 1) == F.col("_key"),
               F.struct((F.col("_range") - 1).alias("range"), F.lit(1).alias("guest")))]
    if wrap:
        first = df.agg(F.min(key)).first()[0]
        homes.append(F.when(F.col("_key") == F.lit(first),
                            F.struct(F.size(points).alias("range"), F.lit(2).alias("guest"))))
    placed = keyed.withColumn("_home", F.explode(F.filter(F.array(*homes), lambda h: h.isNotNull()))).select(
        *df.columns, "_key", F.col("_home.range").alias("_range"), F.col("_home.guest").alias("_guest"))
    ready = prepare(placed.repartition(n, "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", "_key", *(ties or []))
    return ready.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).filter(
        "_guest = 0").drop("_key", "_range", "_guest")
