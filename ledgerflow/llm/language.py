"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, by the forward algorithm; a text's is the product over its words. The
piece probabilities come from expectation maximisation over the same lattices,
on the word counts of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.pieces import MARK, read_pieces
from ledgerflow.llm.texts import labelled_sample, with_text_columns

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
LONGEST_PIECE = 6
# Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 24
PER_LANGUAGE = 300
ROUNDS = 4
REMEMBERED = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: np.ndarray  # sorted hashes of the pieces
    chance: np.ndarray  # pieces x languages, then a row for letters without a piece and a row of zeros


def marked_words(text: str) -> list[str]:
    words = LETTERS.findall(text.lower())
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def piece_hashes(pieces: list[str]) -> np.ndarray:
    found = [np.zeros(0, np.uint64)]
    for size in {len(p) for p in pieces}:
        codes = _codes([p for p in pieces if len(p) == size])
        h = codes[:, 0]
        for i in range(1, size):
            h = h * _BASE + codes[:, i]
        found.append(h)
    return np.unique(np.concatenate(found))


def lattices(words: list[str], pieces: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For the words of each length: their positions, and the piece at every start for each piece length."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        codes = _codes([MARK + words[i] for i in members])
        found, h = [], np.zeros_like(codes)
        for length in range(1, min(LONGEST_PIECE, size + 1) + 1):
            h = h[:, :size + 2 - length] * _BASE + codes[:, length - 1:]
            at = np.minimum(np.searchsorted(pieces, h), len(pieces) - 1)
            found.append(np.where(pieces[at] == h, at, len(pieces) + (length > 1)))
        yield members, found


def forward(found: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """The summed probability of all cuts of the first 0, 1, ... letters: letters x words x languages."""
    count, size = found[0].shape
    alpha = np.zeros((size + 1, count, chance.shape[1]))
    alpha[0] = 1
    for end in range(1, size + 1):
        for length in range(1, min(len(found), end) + 1):
            alpha[end] += alpha[end - length] * chance[found[length - 1][:, end - length]]
    return alpha


def expected_counts(found: list[np.ndarray], chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece, given how often each language has each word."""
    alpha = forward(found, chance)
    beta, uses = np.zeros_like(alpha), np.zeros_like(chance)
    beta[-1] = counts / np.maximum(alpha[-1], 1e-300)
    for start in range(len(alpha) - 2, -1, -1):
        for length in range(1, min(len(found), len(alpha) - 1 - start) + 1):
            ids = found[length - 1][:, start]
            after = chance[ids] * beta[start + length]
            beta[start] += after
            for k, part in enumerate((alpha[start] * after).T):
                uses[:, k] += np.bincount(ids, part, len(chance))
    return uses


def train(labelled: DataFrame, pieces: list[str] | None = None, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang) with a language; ``per_language`` bounds the documents used."""
    pieces = sorted({p.lower() for p in pieces or read_pieces() if len(p) <= LONGEST_PIECE and p[0] != "<"})
    sample, taken = labelled_sample(
        labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang"), "lang", per_language)
    # Long runs of letters are learnt in the parts they are scored in.
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0))
    rows = sample.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count().collect()
    languages, hashes = sorted(taken), piece_hashes(pieces)
    distinct = sorted({r.word for r in rows})
    if not distinct:
        return LanguageModel([], hashes, np.empty((len(hashes) + 2, 0)))
    place, column = {w: i for i, w in enumerate(distinct)}, {x: i for i, x in enumerate(languages)}
    counts = np.zeros((len(distinct), len(languages)))
    for r in rows:
        counts[place[r.word], column[r.lang]] += r["count"]
    cut = [(found, counts[members]) for members, found in lattices(distinct, hashes)]
    chance = np.full((len(hashes) + 2, len(languages)), 1 / len(hashes))
    chance[-1] = 0
    for _ in range(ROUNDS):
        uses = sum(expected_counts(found, chance, part) for found, part in cut) + 0.1
        uses[-1] = 0
        chance = uses / uses.sum(axis=0)
    return LanguageModel(languages, hashes, chance)


class Scorer:
    """Scores texts; remembers the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.place = model, {}
        self.logs = np.empty((REMEMBERED, len(model.languages)))

    def learn(self, new: list[str]) -> None:
        at = len(self.place)
        while at + len(new) > len(self.logs):
            self.logs = np.concatenate([self.logs, np.empty_like(self.logs)])
        for members, found in lattices(new, self.model.pieces):
            self.logs[at + members] = np.log(np.maximum(forward(found, self.model.chance)[-1], 1e-300))
        self.place.update(zip(new, range(at, at + len(new))))

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if not self.model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        words = [marked_words(t) if t else [] for t in texts]
        if len(self.place) > REMEMBERED:
            self.place = {}
        self.learn(list({w for ws in words for w in ws if w not in self.place}))
        languages, scores = [], []
        for ws in words:
            total = self.logs[[self.place[w] for w in ws]].sum(axis=0)
            shares = np.exp(total - total.max())
            languages.append(self.model.languages[int(total.argmax())] if ws else UNKNOWN)
            scores.append(float(shares.max() / shares.sum()) if ws else 0.0)
        return languages, scores


def identify(df: DataFrame, model: LanguageModel, text: str = "text",
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Append the likeliest language of each whole text and its posterior probability.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts where the model has no language.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))
    scorer: list[Scorer] = []

    def work(texts):
        if not scorer:
            scorer.append(Scorer(LanguageModel(*shared.value)))
        return list(scorer[0].score(texts))

    return with_text_columns(df, text, work, f"`{language}` string, `{score}` double")
