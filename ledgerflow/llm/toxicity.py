"""Toxicity scores by FTRL-proximal logistic regression.

Features are hashed words, word pairs and pairs that skip one word, each
counted once per text. FTRL-proximal gives every coordinate its own learning
rate and, through the L1 term, leaves most weights at exactly zero, so the
model is a short list of (bucket, weight) pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ledgerflow.llm.language import LETTERS
from ledgerflow.llm.texts import labelled_sample, with_text_columns

BITS = 20
# Labelled documents per class that training reads.
PER_LABEL = 3000
PASSES = 8
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 6.0, 1.0
_PAIR, _SKIP, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


class ToxicityModel(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, neighbours and one-word skips of a text, with repeats."""
    words = LETTERS.findall((text or "").lower())
    h = np.fromiter(map(xxh32_intdigest, words), np.uint64, len(words)) + np.uint64(1)
    grams = np.concatenate([h, h[:-1] * _PAIR + h[1:], h[:-2] * _SKIP + h[2:]])
    return ((grams * _MIX) >> np.uint64(64 - BITS)).astype(np.int32)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2))


def fit(examples: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    """Train on (distinct buckets, label) pairs, in the order given."""
    bias = 2 ** BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    examples = [(np.append(x, bias), y) for x, y in examples]
    for _ in range(PASSES):
        for x, y in examples:
            zx, nx = z[x], n[x]
            w = _weights(zx, nx)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[x] += slope - (np.sqrt(nx + slope ** 2) - np.sqrt(nx)) / RATE * w
            n[x] += slope ** 2
    w = _weights(z, n)
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept.astype(np.int32), w[kept], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic).

    A sample of at most about ``per_label`` documents of each class is turned
    into features in parallel and trained on in one task. Rows without a label
    are ignored; a document with both labels counts as toxic. Where toxic
    documents are rare they are over-represented in the sample, so scores are
    those of a corpus with classes of about the same size.
    """
    known = labels.filter("toxic is not null and doc_id is not null")
    sample, _ = labelled_sample(known, "toxic", per_label)
    sample = sample.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))

    def distinct(texts):
        return [[np.unique(features(t)).tobytes() for t in texts]]

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    ready = with_text_columns(rows, "text", distinct, "buckets binary").select(
        "toxic", "buckets", F.xxhash64("doc_id").alias("turn"))

    def learn(batches):
        rows = pd.concat([pd.DataFrame({"turn": [], "toxic": [], "buckets": []}), *batches]).sort_values("turn")
        model = fit([(np.frombuffer(b, np.int32), int(y)) for b, y in zip(rows.buckets, rows.toxic)])
        yield pd.DataFrame({"bucket": np.append(model.buckets, -1), "weight": np.append(model.weights, model.bias)})

    learnt = ready.repartition(1).mapInPandas(learn, "bucket int, weight double").toPandas()
    weights = learnt[learnt.bucket >= 0]
    bias = float(learnt.weight[learnt.bucket < 0].sum())
    return ToxicityModel(weights.bucket.to_numpy(), weights.weight.to_numpy(), bias)


def score_texts(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Append the probability (0 to 1) that each whole text is toxic; null texts score as empty ones."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))
    table: list[np.ndarray] = []

    def work(texts):
        buckets, weights, bias = shared.value
        if not table:
            table.append(np.zeros(2 ** BITS))
            table[0][buckets] = weights
        w, found = table[0], []
        for t in texts:
            x = features(t)
            found.append(bias + w[np.unique(x[w[x] != 0])].sum())
        return [list(1 / (1 + np.exp(-np.clip(found, -30, 30))))]

    return with_text_columns(df, text, work, f"`{score}` double")
