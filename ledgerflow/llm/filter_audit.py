"""How quality filters interact: what each removes, alone and after others, in every order.

Documents are counted by part and by the filters that they fail. A decision diagram of
these counts is reordered level by level through all orders of the filters; its
all-pass path gives the steps of each order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.diagram import Diagram, swaps
from ledgerflow.llm.texts import SLICE

# The filters and what a text fails them for: A few words, B repeated words, C capitals,
# D characters of markup, E the text of an earlier document.
FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
# Bytes that continue a character of UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")
STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    capitals, size = len(text) - len(text.translate(None, CAPITALS)), len(text.translate(None, CONTINUED))
    fails = (len(words) < FEWEST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
             100 * capitals > MOST_CAPITALS * size, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE):
            batch = whole.slice(at, SLICE)
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                "failures": pa.array(map(text_failures, texts), pa.int32()),
                "digest": pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary())})


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failures, n, good, toxic): documents by source and by the filters they fail, as bits."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _read_texts, "doc_id bigint, part string, failures int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    kind = ["digest", "part", "failures", "good", "toxic"]
    # Copies are counted before they meet, so a text in a third of all documents is a few rows. Only
    # the rows of its smallest id are no copies. Rows without an id neither are nor have copies.
    copies = rows.join(marks, "doc_id", "left").select(
        "doc_id", "part", "failures", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    ).groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"))
    least = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first").isNull(), F.col("n")).when(F.col("first") == least, F.col("n_first")).otherwise(0)
    split = copies.select(*kind, "n", originals.alias("originals")).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(COPY).alias("copy"), (F.col("n") - F.col("originals")).alias("n")))).alias("s")).filter("s.n > 0")
    return split.groupBy("part", (F.col("failures") + F.col("s.copy")).alias("failures")).agg(
        F.sum("s.n").alias("n"), *[F.sum(F.col(c) * F.col("s.n")).alias(c) for c in ("good", "toxic")])


def _all_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """The steps of all orders for the counts of one part."""
    diagram = Diagram(len(FILTERS), {row.failures: (row.n, row.good, row.toxic) for row in counts.itertuples()})
    rows, total, alone, summed = [], {}, {}, dict.fromkeys(FILTERS, 0)
    for level in [None, *swaps(len(FILTERS))]:
        if level is not None:
            diagram.swap(level)
        order = "".join(FILTERS[i] for i in diagram.order)
        for step, (which, (removed, good, toxic), (kept, _, _)) in enumerate(diagram.steps(), 1):
            name = FILTERS[which]
            rows.append((order, step, name, kept, removed, good, toxic))
            summed[name] += removed
            if step == 1:
                total[name] = removed
            if step == len(FILTERS):
                alone[name] = removed
    part = counts["part"].iloc[0]
    return pd.DataFrame(
        [(part, order, step, kept, removed, total[name] - removed, alone[name], good, toxic, summed[name])
         for order, step, name, kept, removed, good, toxic in rows],
        columns=[field.split()[0] for field in STEPS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each source of docs.

    Takes docs (doc_id, text, source) and labels (doc_id, quality, toxic). Each row
    counts documents of its part (a null source is the empty string): kept after the step, removed
    by it, redundant (fail its filter, but were removed earlier), unique_fails (fail
    no other filter), good_lost and toxic_lost (removed, with that label), and shapley,
    what the filter removes summed over all orders. Null texts are empty; documents
    without a label are neither good nor toxic; of repeated labels, any 1 counts. An empty table gives no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_all_orders, STEPS)
