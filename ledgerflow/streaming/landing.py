"""Replaying an archived table as a stream of landed files (backfills).

Live fetches land as Parquet files in a folder that a file stream reads. To
rebuild the tables from an archive, the archived rows are landed the same
way: range-partitioned on an order (arrival time, or block number) into
files of a bounded number of rows, so each micro-batch takes a few files.
The stream jobs do not depend on the order in which files are taken; the
order only shapes how much each batch holds back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows per landed file when replaying an archive.
ROWS_PER_FILE = 200_000
# Files landed at least, so that a replay runs several micro-batches.
MIN_FILES = 4
# Bytes of a row group in a landed file. A row group is read by one task, so small ones
# let a batch of a single file keep all cores busy.
ROW_GROUP_BYTES = 4 * 2 ** 20
# Micro-batches a replay aims for, as long as a batch stays within MAX_FILES.
TARGET_BATCHES = 8
MAX_FILES = 32


def land_ordered(df: DataFrame, folder: str, order: list[str], rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write df into folder as range-ordered files; returns the number of files."""
    rows = df.count()
    files = max(MIN_FILES, math.ceil(rows / rows_per_file))
    (df.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder))
    return files


def files_per_batch(files: int, target_batches: int = TARGET_BATCHES) -> int:
    """Files for one micro-batch; a long archive takes more batches, not larger ones."""
    return min(MAX_FILES, max(1, math.ceil(files / target_batches)))


def read_landed(spark: SparkSession, folder: str, schema: StructType, per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder, ``per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(folder)
