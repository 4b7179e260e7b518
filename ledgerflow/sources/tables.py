"""Stored tables: one Parquet folder or file per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_null_defaults(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nulls become 0, empty text, empty bytes or the epoch by column type, but in the columns of ``keep``."""
    cols = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        c = F.col(field.name)
        if field.name in keep:
            pass
        elif kind in ("integer", "long", "short", "byte", "double", "float") or kind.startswith("decimal"):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif kind == "string":
            c = F.coalesce(c, F.lit(""))
        elif kind == "binary":
            c = F.coalesce(c, F.lit(bytearray()))
        elif kind in ("timestamp", "timestamp_ntz"):
            c = F.coalesce(c, F.lit("1970-01-01 00:00:00").cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)
