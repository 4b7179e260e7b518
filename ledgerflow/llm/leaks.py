"""Benchmark items in training documents, also with other numbers, names and units.

Texts become templates: numbers, names and units after a number turn into typed
placeholders. Windows of eight template words are looked up by hash among those
of the benchmark, and windows of few plain words as they are written, which finds
exact copies of items that are mostly numbers or names. Where an item's windows are found, the values behind the
placeholders are compared: where a value of the item is replaced, it must be by
one value throughout, as it is where a question was given new figures.

The benchmark is the query set: it is taken in blocks of a fixed number of
words, each broadcast and held against all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.texts import free_name, with_text_columns

WINDOW = 8
# Share of an item's windows that a document must hold,
COVERAGE = 0.5
# or else so many of its words in a row.
PASSAGE = 13
# Words of benchmark text in one broadcast block.
BLOCK_WORDS = 1_000_000
UNITS = frozenset("""
mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers
mg g kg t oz lb lbs grams kilograms tonnes tons ounces pounds ml cl l litres liters gallons
ms s min h sec secs mins hrs seconds minutes hours days weeks months years
percent degrees dollars cents euros usd eur gbp kb mb gb tb w kw v hz mph kph
""".split())
TOKEN = re.compile(r"\w+|[.!?:\n]")

_ODD = np.random.default_rng(7).integers(1, 2 ** 63, WINDOW, dtype=np.uint64) | np.uint64(1)
_WORD, _NAME, _NUMBER, _UNIT, _END = range(5)
_UNIT_HASHES = np.array([xxh64_intdigest(u) for u in UNITS], np.uint64)


def _kind(c: str) -> int:
    return _END if c in ".!?:\n" else _NUMBER if c.isdigit() else _NAME if c.isupper() else _WORD


# What a token may be, by its first character; those beyond the table begin plain words.
_KINDS = np.array([_kind(chr(i)) for i in range(2 ** 16)] + [_WORD], np.int8)
_SMALL = np.array([chr(i).islower() for i in range(2 ** 16)] + [False])


class Template(NamedTuple):
    """The template words of some texts, one after the other."""
    codes: np.ndarray  # a hash, or the kind of placeholder
    written: np.ndarray  # the hash of the word itself
    slots: np.ndarray  # whether it is a placeholder
    text: np.ndarray  # which text it belongs to
    words: list[str]
    place: np.ndarray  # its place in words

    def word(self, i: int) -> str:
        return self.words[self.place[i]].lower()


def template(texts: list[str | None]) -> Template:
    """Turn numbers, names and units into placeholders.

    Numbers are words that start with a digit, units stand right after one,
    names have a capital and a small letter and do not start a sentence.
    """
    tokens, sizes = [], []
    for text in texts:
        found = TOKEN.findall(text or "")
        tokens.append("\n")
        tokens += found
        sizes.append(len(found) + 1)
    codes = np.fromiter(map(xxh64_intdigest, map(str.lower, tokens)), np.uint64, len(tokens))
    heads = np.minimum(np.array(tokens, "U2").view(np.uint32).reshape(-1, 2), 2 ** 16)
    kinds = _KINDS[heads[:, 0]]
    starts = np.r_[True, kinds[:-1] == _END]
    kinds[(kinds == _NAME) & (starts | ~_SMALL[heads[:, 1]])] = _WORD
    place = np.flatnonzero(kinds != _END)
    codes, kinds, text = codes[place], kinds[place], np.repeat(np.arange(len(texts)), sizes)[place]
    after = np.flatnonzero((kinds[:-1] == _NUMBER) & (text[1:] == text[:-1])) + 1
    kinds[after[np.isin(codes[after], _UNIT_HASHES)]] = _UNIT
    slots, written = kinds != _WORD, codes.copy()
    codes[slots] = kinds[slots]
    return Template(codes, written, slots, text, tokens, place)


def windows(t: Template, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows inside one text: places, hashes, hashes as written, and whether at least half are plain words.

    Windows of fewer plain words are hashed as written.
    """
    count = max(0, len(t.codes) - size + 1)
    found, written = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for i in range(size):
        found += t.codes[i:count + i] * _ODD[i]
        written += t.written[i:count + i] * _ODD[i]
    sums = np.r_[0, np.cumsum(~t.slots)]
    at = np.flatnonzero(t.text[size - 1:] == t.text[:count]) if count else np.zeros(0, int)
    plain = 2 * (sums[at + size] - sums[at]) >= size
    return at, np.where(plain, found[at], written[at]), written[at], plain


class Items:
    """A block of benchmark items, indexed by the hashes of their windows."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.templates, self.count, self.plain = [], [], [], []
        where: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        # In capitals or small letters throughout, names are words like others: items are also indexed that way.
        for item_id, text in dict.fromkeys((i, t) for item_id, text in items for i, t in (
                (item_id, text), (item_id, text.lower()))):
            t = template([text])
            size = min(WINDOW, len(t.codes))
            at, hashes, written, plain = windows(t, size) if size else [np.zeros(0, int)] * 4
            # A name may count as a plain word in one place only, so both hashes are known.
            for p, h, w in zip(at.tolist(), hashes.tolist(), written.tolist()):
                for known in {h, w}:
                    where[size][known].append((len(self.ids), p))
            self.ids.append(item_id)
            self.templates.append(t)
            self.count.append(len(at))
            self.plain.append(frozenset(at[plain != 0].tolist()))
        self.where = {size: dict(found) for size, found in where.items()}
        self.hashes = {size: np.sort(np.array(list(found), np.uint64)) for size, found in where.items()}

    def found_in(self, texts: list[str | None]) -> list[list[dict]]:
        """The items that each text holds: item_id, coverage, and how many values differ."""
        t = template(texts)
        hits: dict[tuple, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for size, known in self.hashes.items():
            at, hashes, _, _ = windows(t, size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero(known[place] == hashes):
                for item, p in self.where[size][int(hashes[i])]:
                    hits[int(t.text[at[i]]), item, size][p].append(int(at[i]))
        found: list[dict] = [{} for _ in texts]
        judged, parts = set(), []
        for (text, item, size), places in hits.items():
            # Windows of few plain words are only found as written, so they do not count against new figures.
            plain, item_id = self.plain[item], self.ids[item]
            coverage = max(len(places) / self.count[item], len(plain & places.keys()) / max(1, len(plain)))
            if coverage < COVERAGE:
                parts.append((text, item, coverage, self._passage(places, size), size))
                continue
            judged.add((text, item_id))
            if coverage >= max(COVERAGE, found[text].get(item_id, {"coverage": 0})["coverage"]):
                changed = self._changed(self.templates[item], size, places, t)
                if changed is not None:
                    found[text][item_id] = {"item_id": item_id, "coverage": coverage, "changed": changed}
        for text, item, coverage, places, size in parts:
            item_id = self.ids[item]
            # Where a text holds most of an item, its values as a whole have decided.
            if places and (text, item_id) not in judged:
                changed = self._changed(self.templates[item], size, places, t)
                if changed is not None:
                    found[text].setdefault(item_id, {"item_id": item_id, "coverage": coverage, "changed": changed})
        return [list(f.values()) for f in found]

    @staticmethod
    def _passage(places: dict[int, list[int]], size: int) -> dict[int, list[int]]:
        """The windows of the longest passage of an item in a text, or none where it is shorter than PASSAGE."""
        best, first, last = (0, 0, 0), 0, None
        for start, p in sorted({(at - p, p) for p, ats in places.items() for at in ats}):
            if last != (start, p - 1):
                first = p
            last = start, p
            best = max(best, (p + 1 - first, first, start))
        count, first, start = best
        return {p: [start + p] for p in range(first, first + count)} if count + size > PASSAGE else {}

    @staticmethod
    def _changed(item: Template, size: int, places: dict[int, list[int]], t: Template) -> int | None:
        """How many of the item's values a text replaces, or None where it does so inconsistently.

        An item that occurs several times is judged by the occurrence with the most windows.
        """
        starts = defaultdict(set)
        for p, ats in places.items():
            for at in ats:
                starts[at - p].add(p)
        start = max(starts, key=lambda s: (len(starts[s]), -s))
        there: dict[str, str] = {}
        for i in sorted({p + k for p in starts[start] for k in range(size)}):
            if t.slots[start + i]:
                mine, theirs = item.word(i), t.word(start + i)
                if mine != theirs and there.setdefault(mine, theirs) != theirs:
                    return None
        return len(there)


def blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items of benchmark (item_id, text) in blocks of about BLOCK_WORDS words."""
    block, size = [], 0
    for row in benchmark.filter("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text.split())
        if size >= BLOCK_WORDS:
            yield Items(block)
            block, size = [], 0
    if block:
        yield Items(block)


def _with_items(docs: DataFrame, items: Items, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    return with_text_columns(docs, "text", lambda texts: [shared.value.found_in(texts)],
                             f"`{name}` array<struct<item_id: bigint, coverage: double, changed: int>>")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, changed) for each benchmark item that a document holds.

    Null and empty texts hold none. Repeated documents or items give repeated rows.
    """
    texts = docs.select("doc_id", "text")
    none = texts.select("doc_id", F.lit(None).cast("bigint").alias("item_id"), F.lit(0.0).alias("coverage"),
                        F.lit(0).alias("changed")).limit(0)
    found = [_with_items(texts, items, "leak").select("doc_id", F.inline("leak")) for items in blocks(benchmark)]
    return reduce(DataFrame.unionByName, found, none) if len(found) != 1 else found[0]


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay as they are."""
    for items in blocks(benchmark):
        name = free_name(docs, "leak")
        docs = _with_items(docs, items, name).filter(F.size(name) == 0).drop(name)
    return docs
