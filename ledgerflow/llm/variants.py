"""Spelling variants: words of a corpus that are one letter apart, and the form each stands for.

The pairs are the words accepted by a composition of finite-state machines: the
vocabulary, one edit, and the vocabulary again (see ``composition``). A
vocabulary is too large for one machine, so it is cut by initial states: one
edit leaves either the first or the last half of a word as it is, so every word
goes to the state reached by its first half, and, read backwards, to the state
reached by its last half. Near words meet in one of the two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.composition import acceptor, one_edit_pairs
from ledgerflow.llm.texts import SLICE
from ledgerflow.operators.ordering import default_ranges
from ledgerflow.session import materialize

# Shortest word, fewest occurrences, and how many times commoner a form must be than its variants.
LETTERS, OCCURRENCES, RATIO = 7, 2, 10
# Words that a task counts before it hands them on, and that it composes at once, apart from those of one state.
COUNTED, COMPOSED = 200_000, 100_000
# Latin-1 bytes: A-Z in lower case, a-z and the letters from U+00C0 as they are, blanks for all else.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256))


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n): runs of the letters a-z and U+00C0 to U+00FF in all texts, A-Z in lower case."""
    def emit(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           "n": pa.array(list(counts.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Characters beyond Latin-1 become question marks, and so blanks.
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update([w for w in words if len(w) >= letters])
                if len(counts) >= COUNTED:
                    yield emit(counts)
                    counts = Counter()
        yield emit(counts)

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= occurrences)


def _by_state(words: DataFrame) -> DataFrame:
    """Each word once for every initial state it starts from: (backward, size, key, letters, n).

    ``key`` is the part that leads to the state, the first ``size`` of the letters. A
    word meets words as long as itself at its own half, and shorter ones at theirs.
    """
    length = F.length("word")
    forward = [F.floor(x / 2) for x in (length, length - 1)]
    backward = [F.floor((x + 1) / 2) for x in (length, length - 1)]
    places = F.array_distinct(F.array(*[
        F.struct(F.lit(side).alias("backward"), size.cast("int").alias("size"))
        for side, sizes in ((False, forward), (True, backward)) for size in sizes]))
    letters = F.when(F.col("place.backward"), F.reverse("word")).otherwise(F.col("word"))
    return words.select("n", "word", F.explode(places).alias("place")).select(
        "place.*", letters.alias("letters"), "n").withColumn("key", F.expr("substring(letters, 1, size)"))


def _compose(backward: bool, size: int, letters: list[str], n: np.ndarray) -> pa.RecordBatch:
    """The near words of the words of some initial states, whose keys have one size; sorted by letters."""
    keys = [w[:size] for w in letters]
    group = np.cumsum([False, *[a != b for a, b in zip(keys, keys[1:])]])
    lengths = np.fromiter(map(len, letters), np.int64, len(letters))
    text = np.frombuffer("".join([w[size:] for w in letters]).encode("utf-32-le"), np.uint32)
    left, right = one_edit_pairs(acceptor(text, lengths - size, group))
    short = np.minimum(lengths[left], lengths[right])
    if backward:
        # Where a letter is doubled, a pair may have both halves in common; it then counts at the first.
        own, less = (np.fromiter((hash(w[len(w) - (len(w) - cut) // 2:]) for w in letters), np.int64, len(letters))
                     for cut in (0, 1))
        heads = [np.where(lengths[side] == short, own[side], less[side]) for side in (left, right)]
        kept = ((short + 1) // 2 == size) & (heads[0] != heads[1])
    else:
        kept = short // 2 == size
    left, right = left[kept], right[kept]
    words = [w[::-1] for w in letters] if backward else letters
    # By falling count, then in code-point order.
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    order = order[np.argsort(-n[order], kind="stable")]
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, left, rank[right])
    np.minimum.at(best, right, rank[left])
    count = np.bincount(np.r_[left, right], minlength=len(words))
    some = np.flatnonzero(count)
    near = order[best[some]]
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[i] for i in some.tolist()], pa.string()), "n_near": pa.array(count[some], pa.int64()),
        "near": pa.array([words[i] for i in near.tolist()], pa.string()), "near_n": pa.array(n[near], pa.int64())})


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose whole initial states, some at a time, from rows sorted by (backward, size, letters)."""
    place, key, letters, counts = None, None, [], []
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE):
            for row in whole.slice(at, SLICE).to_pylist():
                here = row["backward"], row["size"]
                if letters and (here != place or len(letters) >= COMPOSED and row["key"] != key):
                    yield _compose(*place, letters, np.array(counts, np.int64))
                    letters, counts = [], []
                place, key = here, row["key"]
                letters.append(row["letters"])
                counts.append(row["n"])
    if letters:
        yield _compose(*place, letters, np.array(counts, np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one edit away, and the commonest (ties: the first) of them."""
    placed = _by_state(words).repartition(default_ranges(words), "backward", "size", "key")
    found = placed.sortWithinPartitions("backward", "size", "letters").mapInArrow(
        _near_words, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form that a chain of forms leads to.

    Every pass doubles the steps taken. A form is commoner than its variant by a
    constant factor, so chains are short and have no cycles.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.filter("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def group_variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES,
                   ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of docs (text) with enough letters and occurrences.

    The form of a word is the commonest word one edit away (ties: the first in
    code-point order) if it is ``ratio`` times as common, else null; the root is
    where the forms of forms end, or the word itself. Null and empty texts have
    no words; every row counts, also where rows repeat; other columns are ignored.
    """
    words = materialize(word_counts(docs, letters, occurrences), "words")
    common = F.col("near_n") >= ratio * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")), "near-words")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
