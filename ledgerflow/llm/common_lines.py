"""Removal of lines that many documents have: menus, licences, signatures.

How many documents hold each line is kept in sorted runs, as tables bucketed and
sorted by a hash of the line. A new batch of documents leaves out the lines that
some run already knows to be common, and becomes a run of its own. When a level
has ``FANOUT`` runs, they are merged into one of the next level, so a line
is rewritten only a few times however many batches come.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.texts import SLICE, free_name, with_text_columns
from ledgerflow.operators.ordering import default_ranges
from ledgerflow.session import materialize, work_dir

# Documents that make a line common, and runs of a level that are merged.
DOCUMENTS, FANOUT = 10, 4
# Batches in which a whole table is taken in.
BATCHES = 8
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


class LineRuns:
    """The levelled runs of (line, n): line hashes and how many documents hold them."""

    def __init__(self, spark: SparkSession, documents: int = DOCUMENTS, fanout: int = FANOUT, buckets: int | None = None):
        self.spark, self.documents, self.fanout = spark, documents, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _every(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _write(self, lines: DataFrame) -> str:
        name = f"lines_{uuid.uuid4().hex}"
        # Dealt as the buckets are, so that each is one file.
        (lines.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", work_dir(self.spark, "lines")).saveAsTable(name))
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        """Runs as one, joined bucket by bucket without a shuffle."""
        rows = self.spark.table(names[0])
        for name in names[1:]:
            more = self.spark.table(name).withColumnRenamed("n", "more")
            rows = rows.join(more, "line", "full").select(
                "line", (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n"))
        return rows

    def add(self, lines: DataFrame) -> None:
        """Take in the lines (line, n) of documents that no earlier batch had."""
        fresh = lines.groupBy("line").agg(F.sum("n").alias("n"))
        for name in self._every():
            fresh = fresh.join(self.spark.table(name).filter(F.col("n") >= self.documents), "line", "left_anti")
        self.levels[0].append(self._write(fresh))
        for level, names in enumerate(self.levels):
            if len(names) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(names)))
            self._forget(level)

    def _forget(self, level: int) -> None:
        """Take merged runs out of the catalog; their files stay until the work folders are released."""
        for name in self.levels[level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels[level] = []

    def common(self) -> DataFrame:
        """The lines that enough documents of all batches have, stored; ends the use of the runs."""
        found = materialize(self._merged(self._every()).filter(F.col("n") >= self.documents).select("line"), "common-lines")
        for level in range(len(self.levels)):
            self._forget(level)
        return found


def line_keys(text: str) -> list[int]:
    """A hash for each line without white space around it and with A-Z in lower case; 0 for an empty one."""
    return [xxh64_intdigest(line) or 1 if line else 0
            for line in map(bytes.strip, text.encode().translate(_LOWER).split(b"\n"))]


def _signed(keys: list[int]) -> np.ndarray:
    return np.array(keys, np.uint64).view(np.int64)


def _distinct_keys(texts: list[str | None]) -> list[list]:
    return [[_signed(sorted({*line_keys(text or "")} - {0})) for text in texts]]


def _drop(rows: list[dict]) -> list[list]:
    """n_lines, n_dropped and kept_text of texts, given the hashes of their common lines."""
    sizes, dropped, kept = [], [], []
    for row in rows:
        lines, common = (row["text"] or "").split("\n"), row["common"]
        sizes.append(len(lines))
        if common:
            common = {c % 2 ** 64 for c in common}
            lines = [line for line, key in zip(lines, line_keys(row["text"])) if key not in common]
        dropped.append(sizes[-1] - len(lines))
        kept.append("\n".join(lines))
    return [sizes, dropped, kept]


def drop_common_lines(docs: DataFrame, documents: int = DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """docs (doc_id, text) with n_lines, n_dropped and kept_text, whose names must be free.

    A line goes from every document if at least ``documents`` have it, whatever
    white space surrounds it and whether A-Z are capitals. Empty lines stay. A null
    or empty text is one empty line. Rows that repeat an id are one document; rows
    without an id are one for each distinct text.
    """
    spark = docs.sparkSession
    owner, common = free_name(docs, "owner"), free_name(docs, "common")
    # Rows that share an owner by chance would only share the names of lines that are common anyway.
    own = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(F.lit("text"), "text"))
    held = with_text_columns(docs.select(own.alias("owner"), "text"), "text", _distinct_keys, "lines array<bigint>")
    held = materialize(held.select("owner", "lines", F.pmod(F.xxhash64("owner"), F.lit(batches)).alias("batch")),
                       "document-lines", partition_by=["batch"])
    pairs = held.select("batch", "owner", F.explode("lines").alias("line"))
    runs = LineRuns(spark, documents)
    for batch in range(batches):
        runs.add(pairs.filter(F.col("batch") == batch).select("owner", "line").distinct().groupBy("line").agg(
            F.count(F.lit(1)).alias("n")))
    found = pairs.join(runs.common(), "line").groupBy("owner").agg(F.collect_set("line").alias("common"))
    marked = docs.withColumn(owner, own).join(found.toDF(owner, common), owner, "left")
    texts = free_name(marked, "row")
    return with_text_columns(
        marked.select(*docs.columns, F.struct(F.col("text"), F.col(common).alias("common")).alias(texts)), texts, _drop,
        "n_lines bigint, n_dropped bigint, kept_text string").drop(texts)
