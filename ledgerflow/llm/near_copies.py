"""Near-duplicate documents by order min-hash.

A document is its sequence of five-word shingles, each labelled with how often
it has occurred before. A sketch takes the two labelled shingles with the
smallest hashes, in text order, so equal sketches hint at equal content in
equal order. Among the documents that share a sketch, each is first compared
with the smallest one, with the one whose sketches are commonest, which is the
likely original of edited copies, and with the next one in the order of their
further sketches. This links most groups with few comparisons.

Every other pair that shares a sketch and is not in one class yet is then ruled
out or compared too. Texts differ by at least as much as the counts of their
shingles over some bins do, which rules out most pairs without their texts.

Candidates are verified by aligning their labelled shingles within a band.
Links form classes; exact copies are represented by one of them throughout.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import components
from ledgerflow.llm.neighbours import with_next
from ledgerflow.llm.texts import free_name, with_text_columns
from ledgerflow.session import materialize

SHINGLE = 5
SKETCHES = 10
TAKEN = 2
SIMILARITY = 0.8
# Bins that a text's shingles are counted in: enough to tell apart texts that share a long common part.
BINS = 512
# Partners of a row looked at together.
BLOCK = 4096
_ODD = np.random.default_rng(5).integers(1, 2 ** 63, 40, dtype=np.uint64) | np.uint64(1)
_LABEL, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's occurrence-labelled shingles, in order; a shorter text is one shingle."""
    words = text.lower().split()
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = max(1, min(SHINGLE, len(h)))
    g = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        g += h[i:len(g) + i] * _ODD[i]
    order = np.argsort(g, kind="stable")
    ranked = g[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]][:len(g)]
    if not first.all():
        at = np.arange(len(g))
        earlier = np.empty(len(g), np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        g = g + earlier * _LABEL
    return g ^ (g >> _SHIFT)


def sketch(text: str | None) -> tuple[list[int] | None, int, bytes]:
    """The order min-hashes of a text (None without words), its shingles' number and their counts by bin."""
    g = shingles(text or "")
    if not len(g):
        return None, 0, b""
    bins = np.minimum(np.bincount((g % np.uint64(BINS)).astype(np.int64), minlength=BINS), 255).astype(np.uint8)
    draws = g[None, :] * _ODD[:SKETCHES, None]
    draws ^= draws >> _SHIFT
    taken = min(TAKEN, len(g))
    at = np.sort(np.argpartition(draws, taken - 1, axis=1)[:, :taken], axis=1)
    mixed = (g[at] * _ODD[SKETCHES:SKETCHES + taken]).sum(axis=1)
    return (mixed ^ (mixed >> _SHIFT)).view(np.int64).tolist(), len(g), bins.tobytes()


def similarity(a: str, b: str, least: float = SIMILARITY) -> float:
    """Shingles aligned in order over all distinct ones, or 0 where that is below ``least``.

    Labelled shingles occur once in a text, so the longest alignment is the
    longest increasing run of partners. Two partners can be no further apart
    than the shingles that may stay unaligned, which bounds the band.
    """
    x, y = shingles(a), shingles(b)
    needed = least * (len(x) + len(y)) / (1 + least)
    if min(len(x), len(y)) < needed:
        return 0.0
    _, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= len(x) + len(y) - 2 * needed + 1
    if near.sum() < needed:
        return 0.0
    partners = to[near][np.argsort(at[near])]
    ends: list[int] = []
    for p in partners.tolist():
        if not ends or p > ends[-1]:
            ends.append(p)
        else:
            ends[bisect_left(ends, p)] = p
    found = len(ends) / (len(x) + len(y) - len(ends))
    return found if found >= least else 0.0


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)


def open_pairs(component: np.ndarray, size: np.ndarray, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of different components that may be similar: a row, and its partners, each pair once.

    Similar texts have at most a fixed share of their shingles apart, and at
    least as many apart as their counts by bin differ.
    """
    apart = (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
    _, code, members = np.unique(component, return_inverse=True, return_counts=True)
    rest = code != members.argmax()
    order = np.argsort(size, kind="stable")
    ordered, bins, code, rest = size[order], bins[order], code[order], rest[order]
    low = np.searchsorted(ordered, ordered * SIMILARITY - 1e-6)
    high = np.searchsorted(ordered, ordered / SIMILARITY + 1e-6, side="right")
    # Pairs inside the largest component need no look, so only the other rows seek partners.
    for i in np.flatnonzero(rest):
        near = np.arange(low[i], high[i])
        near = near[(code[near] != code[i]) & (~rest[near] | (near > i))]
        for start in range(0, len(near), BLOCK):
            some = near[start:start + BLOCK]
            differ = (np.maximum(bins[some], bins[i]) - np.minimum(bins[some], bins[i])).sum(axis=1)
            some = some[differ <= apart * (ordered[some] + ordered[i])]
            if len(some):
                yield int(order[i]), order[some]


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """open_pairs of each bucket, from (bucket, original, component, size, bins) sorted by bucket."""
    def pairs(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        ids, component, size = (rows.column(c).to_numpy() for c in ("original", "component", "size"))
        bins = np.frombuffer(b"".join(rows.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)
        for i, partners in open_pairs(component, size, bins):
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(ids[i], ids[partners]), pa.int64()),
                                              "b": pa.array(np.maximum(ids[i], ids[partners]), pa.int64())})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column("bucket")[0].as_py() != bucket[start]:
                yield from pairs(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield from pairs(held)


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, copy_of) for every row of docs (doc_id, text).

    class_id is the smallest doc_id of the near-duplicate class, copy_of the
    smallest with exactly the same text. Documents without words and rows with
    a null id are in classes of their own. Rows that repeat an id are versions of
    one document, so they are in one class, with all that is like any of them.
    """
    texts = docs.select("doc_id", "text")
    sketched = materialize(with_text_columns(
        texts, "text", lambda rows: list(zip(*map(sketch, rows))), "sketches array<bigint>, size bigint, bins binary"
    ).select("doc_id", F.md5("text").alias("text_key"), "sketches", "size", "bins"), "sketches")

    known = sketched.filter("doc_id is not null and sketches is not null")
    originals = materialize(known.groupBy("text_key").agg(
        F.min("doc_id").alias("original"), F.min("sketches").alias("sketches"),
        F.min("size").alias("size"), F.min("bins").alias("bins")), "originals")
    digits = lambda i: F.lpad(F.hex(F.get("sketches", F.col("pos") + i)), 16, "0")
    entries = originals.select("original", "sketches", F.explode(F.sequence(F.lit(0), F.lit(SKETCHES - 1))).alias("pos"))
    further = [F.left(F.lpad(F.hex(F.get("sketches", (F.col("pos") + i) % SKETCHES)), 16, "0"), F.lit(6))
               for i in range(1, 5)]
    entries = entries.select("original", F.concat(F.char(F.col("pos") + 65), digits(0)).alias("bucket"),
                             F.concat(*further, F.lpad(F.hex("original"), 16, "0")).alias("place"))
    beside = with_next(entries, F.concat("bucket", "place"), ["original", "bucket"]).filter("bucket = next_bucket")
    # The two documents of a smaller bucket stand beside each other.
    crowds = entries.groupBy("bucket").agg(F.min("original").alias("first"), F.count(F.lit(1)).alias("members")).filter(
        "members > 2")
    crowded = materialize(entries.select("original", "bucket").join(crowds, "bucket"), "crowded")
    common = crowded.groupBy("original").agg(F.sum("members").alias("common"))
    likely = crowded.join(common, "original").groupBy("bucket").agg(
        F.max_by("original", F.struct("common", "original")).alias("likely"))
    pairs = materialize(beside.select("original", F.col("next_original").alias("other")).unionByName(
        crowded.join(likely, "bucket").select("original", F.explode(F.array("first", "likely")).alias("other"))
    ).filter("original <> other").select(
        F.least("original", "other").alias("a"), F.greatest("original", "other").alias("b")).distinct(), "pairs")

    side = lambda name: texts.filter("text is not null").select(
        F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    linked = lambda pairs: materialize(pairs.join(side("a"), "a").join(side("b"), "b").withColumn(
        "similarity", _similarity("text_a", "text_b")).filter("similarity > 0").select("a", "b"), "links")
    named = components(linked(pairs))

    placed = crowded.select("original", "bucket").join(named, F.col("original") == F.col("node"), "left").select(
        "original", "bucket", F.coalesce("component", "original").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter(
        "least <> most").select("bucket")
    unsettled = placed.join(mixed, "bucket").join(originals.select("original", "size", "bins"), "original").select(
        "bucket", "original", "component", "size", "bins")
    further_links = linked(materialize(unsettled.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _open_pairs, "a bigint, b bigint").distinct().join(pairs, ["a", "b"], "left_anti"), "open-pairs"))
    if not further_links.isEmpty():
        named = components(named.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(further_links))
    labelled = originals.join(named, F.col("original") == F.col("node"), "left").select(
        "text_key", "original", F.coalesce("component", "original").alias("component"))
    return sketched.join(labelled, "text_key", "left").select(
        "doc_id",
        F.when(F.col("sketches").isNull(), F.col("doc_id")).otherwise(
            F.when(F.col("doc_id").isNotNull(), F.col("component"))).alias("class_id"),
        F.when(F.col("sketches").isNull(), F.col("doc_id")).otherwise(
            F.when(F.col("doc_id").isNotNull(), F.col("original"))).alias("copy_of"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class: that of its smallest doc_id, by text where the id repeats.

    Rows with a null id stay. All columns stay as they are.
    """
    kept, turn = free_name(docs, "kept"), free_name(docs, "turn")
    first = classes(docs).filter("doc_id = class_id").select("doc_id").distinct().withColumn(kept, F.lit(True))
    numbered = docs.join(first, "doc_id", "left").filter(F.col(kept) | F.col("doc_id").isNull()).withColumn(
        turn, F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
    return numbered.filter((F.col(turn) == 1) | F.col("doc_id").isNull()).select(*docs.columns)
