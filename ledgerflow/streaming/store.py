"""Tables written one micro-batch at a time, safe to run again after a failure.

Each table is a folder with one sub-folder per micro-batch (``batch_id=N``).
A batch writes only its own sub-folders, replacing each one whole, and
records its progress row last. Readers take sub-folders up to the last
recorded batch. Structured Streaming runs an unfinished batch again with the
same id and the same input, so a batch that failed part-way overwrites its
own partial output and never adds rows twice; state read by batch N comes
only from batches before N, which makes the rerun produce the same output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.session import small_methods

BATCH = "batch_id"
PROGRESS = "_progress"


class BatchStore:
    """A folder of per-batch partitioned tables plus a progress table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Replace the table's sub-folder of one batch with df (written even when empty)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with small_methods(df.sparkSession):
            writer.parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    def read(self, name: str, schema: StructType, upto: int | None = None,
             only: int | None = None, keep_batch: bool = False) -> DataFrame:
        """Rows of the given batches (all up to ``upto``, or just ``only``), without batch_id unless kept.

        The batch filter is on the partition column, so other batches' folders
        are not read. A table that has never been written reads as empty.
        """
        full = StructType([f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            df = self.spark.createDataFrame([], full)
        if only is not None:
            df = df.filter(F.col(BATCH) == only)
        if upto is not None:
            df = df.filter(F.col(BATCH) <= upto)
        return df if keep_batch else df.drop(BATCH)

    def progress(self, before: int | None = None) -> Row | None:
        """The progress row of the latest recorded batch (below ``before`` if given)."""
        try:
            df = self.spark.read.parquet(self.path(PROGRESS))
        except AnalysisException:
            return None
        if before is not None:
            df = df.filter(F.col(BATCH) < before)
        rows = df.orderBy(F.col(BATCH).desc()).limit(1).collect()
        return rows[0] if rows else None

    def committed(self) -> int | None:
        """Id of the last batch whose progress was recorded."""
        row = self.progress()
        return None if row is None else int(row[BATCH])

    def commit(self, batch_id: int, values: dict) -> None:
        """Record a batch's progress; this is the last write of the batch."""
        row = self.spark.createDataFrame([Row(**values)])
        self.write(PROGRESS, row.coalesce(1), batch_id)
