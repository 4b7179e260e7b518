"""Removal of passages that an earlier document already has.

A word goes if it lies in a window of 13 words that also starts in a document
with a smaller doc_id. Windows are looked up in compressed full-text indexes
(FM-indexes), one per shard, by backward search.

Shards are cut by content, so that no document has to pass through all of them.
Every window has an anchor: the phrase of five words in it that hashes highest.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
a text falls into a few segments, each for the shard of its anchor. Only
segments whose anchor occurs in a second text are indexed and searched, and equal
segments are indexed once. Of equal texts, only the first document takes part: the
others have nothing of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.texts import SLICE, with_text_columns
from ledgerflow.operators.ordering import default_ranges
from ledgerflow.session import materialize

WINDOW = 13
PHRASE = 5
# The lowest bits of an anchor are free: for the number of texts that have it, or for a place.
FREE_BITS = 12
MOST = 2 ** FREE_BITS - 1
# Anchors that a task gathers before it hands them on.
GATHERED = 4_000_000
# Texts beyond which the windows of an anchor are dealt over all shards.
COMMON = 5_000
# Segments in one index, apart from those of a single anchor.
INDEXED = 200_000
_ODD = np.random.default_rng(3).integers(1, 2 ** 63, PHRASE + 1, dtype=np.uint64) | np.uint64(1)


def segments(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, tuple[np.ndarray, ...]]:
    """Cut UTF-8 texts into segments: runs of windows with one anchor.

    Returns all words, where each text begins among them, and for each segment
    its text, its anchor, its first word and its number of windows.
    """
    # Without an argument, split takes the six ASCII characters of white space.
    cut = [t.split() for t in texts]
    words = list(chain.from_iterable(cut))
    begin = np.cumsum([0, *map(len, cut)])
    if len(words) < WINDOW:
        return words, begin, (np.zeros(0, np.int64),) * 4
    text = np.repeat(np.arange(len(cut)), np.diff(begin))
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - PHRASE + 1
    most = np.zeros(count, np.uint64)
    for i in range(PHRASE):
        most += h[i:count + i] * _ODD[i]
    most = (most ^ most >> np.uint64(32)) * _ODD[PHRASE]
    # The largest of all phrases of a window, by doubling.
    width, reach = WINDOW - PHRASE + 1, 1
    while 2 * reach <= width:
        most = np.maximum(most[:-reach], most[reach:])
        reach *= 2
    last = count - width + 1
    most = np.maximum(most[:last], most[width - reach:width - reach + last])
    at = np.flatnonzero(text[WINDOW - 1:] == text[:last])
    anchor = (most[at] >> np.uint64(FREE_BITS) << np.uint64(FREE_BITS)).view(np.int64)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[at[1:]] != text[at[:-1]])][:len(at)]
    first = np.flatnonzero(new)
    return words, begin, (text[at[first]], anchor[first], at[first], np.diff(np.r_[first, len(at)]))


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def _deal(anchors: np.ndarray, owners: np.ndarray, parts: int) -> pa.RecordBatch:
    """The anchors of many texts as a row for each part of the anchors.

    An anchor that several of these texts have is known to be shared. It is sent
    once with their number; the texts' own pairs are marked as settled and only pass through.
    """
    order = np.lexsort((owners, anchors))
    anchors, owners = anchors[order], owners[order]
    once = np.r_[True, (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])][:len(anchors)]
    anchors, owners = anchors[once], owners[once]
    begin = _runs(anchors)
    held = np.diff(np.r_[begin, len(anchors)])
    sent = anchors[begin] | np.minimum(held, MOST)
    several = np.repeat(held > 1, held)
    anchors = np.r_[sent, anchors[several]]
    owners = np.r_[owners[begin], owners[several]]
    # The highest bits tell anchors apart least, as large ones were chosen.
    part = (anchors >> FREE_BITS) % parts
    order = np.argsort(part, kind="stable")
    begin = _runs(part[order])
    cut = [np.split(x[order], begin[1:]) for x in (anchors, owners)]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(part[order][begin], pa.int32()),
        **{name: pa.array([x.tobytes() for x in xs], pa.binary()) for name, xs in zip(("anchors", "owners"), cut)}})


def _shared(anchors: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """The pairs of all anchors that several texts have; the lowest bit tells whether an anchor is common."""
    base, held = anchors & ~MOST, anchors & MOST
    order = np.argsort(base, kind="stable")
    base, held, owners = base[order], held[order], owners[order]
    begin = _runs(base)
    total = np.add.reduceat(held, begin) if len(begin) else held
    size = np.diff(np.r_[begin, len(base)])
    kept = np.repeat(total > 1, size)
    common = np.repeat(total > COMMON, size)
    return pa.RecordBatch.from_pydict({"key": pa.array(owners[kept], pa.int64()),
                                       "anchor": pa.array((base | common)[kept], pa.int64())})


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(key, anchors): the anchors that each text (key, text) has in common with another one.

    Anchors travel as arrays, dealt by their value. However many texts have one, it is
    sent only once for each few million anchors.
    """
    parts = 4 * default_ranges(texts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                _, _, (text, anchor, _, _) = segments(_texts(batch.column("text")))
                if len(anchor):
                    held.append((anchor, batch.column("key").to_numpy()[text]))
                    size += len(anchor)
                if size >= GATHERED:
                    yield _deal(*map(np.concatenate, zip(*held)), parts)
                    held, size = [], 0
        if held:
            yield _deal(*map(np.concatenate, zip(*held)), parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["part"] != part:
                    yield _shared(*map(np.concatenate, zip(*held)))
                    held = []
                part = row["part"]
                held.append([np.frombuffer(row[c], np.int64) for c in ("anchors", "owners")])
        if held:
            yield _shared(*map(np.concatenate, zip(*held)))

    dealt = texts.select("key", "text").mapInArrow(gather, "part int, anchors binary, owners binary")
    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
        compare, "key bigint, anchor bigint").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of (doc_id, key, text, anchors) whose anchor is in anchors.

    Those of a common anchor are cut into single windows, each for a shard of its own.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE):
            batch = whole.slice(at, SLICE)
            batch = batch.filter(batch.column("anchors").is_valid())
            texts, ids, keys = _texts(batch.column("text")), batch.column("doc_id").to_numpy(), batch.column("key").to_numpy()
            words, begin, (text, anchor, first, count) = segments(texts)
            # The free bits of an anchor hold the text's place, to look up all segments at once.
            anchors = batch.column("anchors")
            place = np.repeat(np.arange(len(texts)), anchors.value_lengths().to_numpy(zero_copy_only=False))
            wanted = anchors.flatten().to_numpy()
            common = (wanted & 1).astype(bool)
            wanted = wanted & ~MOST | place
            kept = np.flatnonzero(np.isin(anchor | text, wanted))
            text, anchor, first, count = text[kept], anchor[kept], first[kept], count[kept]
            single = np.isin(anchor | text, wanted[common])
            copies = np.where(single, count, 1)
            item = np.repeat(np.arange(len(count)), copies)
            offset = np.arange(len(item)) - np.repeat(np.cumsum(copies) - copies, copies)
            text, first, count, single = text[item], first[item] + offset, np.where(single, 1, count)[item], single[item]
            found = [b" ".join(words[f:t]) for f, t in zip(first.tolist(), (first + count + WINDOW - 1).tolist())]
            shard = anchor[item]
            alone = np.flatnonzero(single)
            shard[alone] = np.fromiter((xxh64_intdigest(found[i]) for i in alone.tolist()), np.uint64, len(alone)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids[text], pa.int64()), "key": pa.array(keys[text], pa.int64()),
                "shard": pa.array(shard, pa.int64()), "start": pa.array(first - begin[text], pa.int32()),
                "words": pa.array(found, pa.binary()).cast(pa.string())})


def first_documents(passages: list[str], documents: np.ndarray) -> list[np.ndarray]:
    """For each window of each passage, the smallest document of all passages that hold it."""
    numbers: dict[str, int] = {}
    cut = [p.split(" ") for p in passages]
    symbols = np.fromiter(
        chain.from_iterable(chain((numbers.setdefault(w, len(numbers) + 1) for w in c), (0,)) for c in cut), np.int64)
    sizes = np.array([len(c) + 1 for c in cut])
    passage = np.repeat(np.arange(len(cut)), sizes)
    starts = np.flatnonzero(passage[WINDOW:] == passage[:-WINDOW])
    index = FmIndex(symbols)
    found = documents[passage[starts]]
    which, low, high = index.repeated(symbols, starts, WINDOW)
    if len(which):
        # Ranges of different windows do not overlap.
        begins, place = np.unique(low, return_inverse=True)
        ends = np.zeros(len(begins), np.int64)
        ends[place] = high
        holders = np.r_[documents[passage[index.suffixes]], 0]
        least = np.minimum.reduceat(holders, np.stack([begins, ends], axis=1).ravel())[::2]
        found[which] = least[place]
    return np.split(found, np.cumsum(sizes - WINDOW)[:-1])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search segments sorted by shard, some shards at a time."""
    def result(rows):
        found = first_documents([r["words"] for r in rows], np.array([r["first"] for r in rows]))
        useful = [(r["segment"], f.tolist()) for r, f in zip(rows, found) if f.min() < r["last"]]
        return pa.RecordBatch.from_pydict({"segment": pa.array([s for s, _ in useful], pa.int64()),
                                           "firsts": pa.array([f for _, f in useful], pa.list_(pa.int64()))})

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(rows) >= INDEXED and row["shard"] != rows[-1]["shard"]:
                yield result(rows)
                rows = []
            rows.append(row)
    if rows:
        yield result(rows)


def _kept(rows: list[dict]) -> list[list]:
    """n_words, n_removed and kept_sha256 of texts, given which windows of their segments go."""
    counts, removed, digests = [], [], []
    for row in rows:
        words = (row["text"] or "").encode().split()
        counts.append(len(words))
        if row["copy"] and len(words) >= WINDOW:
            words = []
        elif row["parts"]:
            edges = np.zeros(len(words) + 1, np.int64)
            for part in row["parts"]:
                at = part["start"] + np.flatnonzero(part["covered"])
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
        removed.append(counts[-1] - len(words))
        digests.append(sha256(b" ".join(words)).hexdigest())
    return [counts, removed, digests]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of docs (doc_id, text).

    Words are runs of anything but ASCII white space; the digest is that of the
    kept words joined by spaces. Null texts have no words. Rows with a null id
    neither remove nor lose words. Rows that repeat an id are versions of one
    document and do not remove each other's words.
    """
    n = 4 * default_ranges(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("key"))
    rows = materialize(texts.filter("doc_id is not null").select("doc_id", "key").distinct(), "text-keys")
    first = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    # Stored, so that the files of the large shuffle are gone before the texts move.
    anchors = materialize(shared_anchors(texts.filter("doc_id is not null")).join(first, "key"), "anchors")
    # Both joins keep all texts, so that Spark moves the texts once and reads them for both.
    cut = texts.join(anchors, ["doc_id", "key"], "left").select("doc_id", "key", "text", "anchors").mapInArrow(
        _segments_of, "doc_id bigint, key bigint, shard bigint, start int, words string"
    ).withColumn("segment", F.xxhash64("shard", "words"))
    distinct = cut.groupBy("segment", "shard", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    searched = distinct.repartition(n, "shard").sortWithinPartitions("shard").mapInArrow(
        _search, "segment bigint, firsts array<bigint>")
    covered = cut.select("doc_id", "key", "start", "segment").join(searched, "segment").select(
        "doc_id", "key", "start", F.transform("firsts", lambda f: f < F.col("doc_id")).alias("covered")
    ).filter(F.exists("covered", lambda c: c)).groupBy("doc_id", "key").agg(
        F.collect_list(F.struct("start", "covered")).alias("parts"), F.lit(False).alias("copy"))
    copies = rows.join(first.withColumnRenamed("doc_id", "first"), "key").filter("doc_id > first").select(
        "doc_id", "key", F.lit(None).cast(covered.schema["parts"].dataType).alias("parts"), F.lit(True).alias("copy"))
    found = texts.join(covered.unionByName(copies), ["doc_id", "key"], "left").select(
        "doc_id", F.struct("text", "parts", "copy").alias("row"))
    return with_text_columns(found, "row", _kept, "n_words bigint, n_removed bigint, kept_sha256 string").drop("row")
