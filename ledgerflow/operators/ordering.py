"""Order-dependent scans that stay distributed.

A plain window without ``partitionBy`` puts every row in one task. These
helpers split the rows at split points instead: keys of a small random sample,
fixed as literal values before the job is planned. Every branch of a plan then
agrees on which range a row belongs to, whatever shuffles Spark chooses. The
ranges are combined through a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_range_bucket"

# Sampled keys per split point; more make the ranges more even.
OVERSAMPLE = 20


def _sort_columns(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _literal(value, kind: T.DataType) -> Column:
    """A collected value as a literal of its type, structs included."""
    if isinstance(kind, T.StructType) and value is not None:
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in kind])
    return F.lit(value).cast(kind)


def split_points(df: DataFrame, key: Column, ranges: int, distinct: bool = True) -> Column:
    """At most ``ranges - 1`` keys of df, ascending, as an array literal; a common key is taken once if ``distinct``.

    The keys are taken evenly from a random sample of about ``OVERSAMPLE *
    ranges`` rows, which is all that reaches the driver.
    """
    keys = df.select(key.alias("key")).filter(F.col("key").isNotNull())
    share = OVERSAMPLE * ranges / max(1, keys.count())
    sample = sorted(row.key for row in (keys if share >= 1 else keys.filter(F.rand() < share)).collect())
    step = max(1, -(-len(sample) // ranges))
    kind = keys.schema["key"].dataType
    chosen = sample[step::step]
    if distinct:
        chosen = list(dict.fromkeys(chosen))
    return F.array(*[_literal(value, kind) for value in chosen]).cast(f"array<{kind.simpleString()}>")


def range_of(points: Column, key: Column, ranges: int, below: bool = False) -> Column:
    """How many split points are at or below the key, or only below it (a null key counts none), by halving."""
    steps = [2 ** i for i in reversed(range(max(1, ranges.bit_length())))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda low, step: F.when(
            F.get(points, low + step - 1) < key if below else F.get(points, low + step - 1) <= key, low + step).otherwise(low))


def _offsets(df: DataFrame, total: Column) -> DataFrame:
    """Per range, ``total`` over all ranges before it; one row per range."""
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return df.select(F.col(_BUCKET), total.over(before).alias("_before"))


def global_row_number(df: DataFrame, order, name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ascending order of the columns given (which must be total)."""
    order_cols = _sort_columns(order)
    n = partitions or default_ranges(df)
    points = split_points(df, order_cols[0], n)
    ranged = df.withColumn(_BUCKET, range_of(points, order_cols[0], n))
    sizes = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    inside = Window.partitionBy(_BUCKET).orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(inside)).join(
        F.broadcast(_offsets(sizes, F.sum("_size"))), _BUCKET)
    return numbered.select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_local")).alias(name))


def global_running_max(df: DataFrame, order, value: Column | str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Running maximum of ``value`` in ascending order of the columns given, over all rows."""
    order_cols = _sort_columns(order)
    value_col = F.col(value) if isinstance(value, str) else value
    n = partitions or default_ranges(df)
    points = split_points(df, order_cols[0], n)
    ranged = df.select("*", range_of(points, order_cols[0], n).alias(_BUCKET), value_col.alias("_value"))
    tops = ranged.groupBy(_BUCKET).agg(F.max("_value").alias("_top"))
    inside = Window.partitionBy(_BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.select("*", F.max("_value").over(inside).alias("_running")).join(
        F.broadcast(_offsets(tops, F.max("_top"))), _BUCKET)
    return scanned.select(*df.columns, F.greatest("_before", "_running").alias(name))
