import random

import numpy as np
import pytest

from ledgerflow.llm.components import components
from ledgerflow.llm.near_copies import BINS, classes, keep_first, open_pairs, similarity, sketch

WORDS = [a + b for a in "bdfgklmnprst" for b in ["a", "e", "i", "o", "u", "an", "er", "il"]]


def _text(rnd, n=120):
    return [rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n)]


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def _by_hand(rows):
    """Classes by comparing all pairs."""
    sets, parent = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: find(i) for i in sets}


def test_classes_equal_those_of_all_pairs(documents):
    rnd = random.Random(4)
    rows = []
    for _ in range(30):
        base = _text(rnd)
        for _ in range(rnd.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2])):
                copy[rnd.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rnd.shuffle(rows)
    found = {r.doc_id: r.class_id for r in classes(documents(rows)).collect()}
    assert found == _by_hand(rows)
    kept = keep_first(documents([(i, t, None, 1) for i, t in rows])).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(found.values())) and kept[0].rows == 1


def test_copies_of_an_original_with_a_middle_id(documents):
    rnd = random.Random(11)
    base = _text(rnd, 400)
    rows = []
    for i in range(200):
        copy = list(base)
        # Spread edits: each copy is like the original, but not like the other copies.
        for k in range(7 if i != 100 else 0):
            copy[20 + 55 * k + rnd.randrange(30)] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    assert similarity(rows[100][1], rows[0][1]) > 0 and similarity(rows[0][1], rows[1][1]) == 0
    assert {r.class_id for r in classes(documents(rows)).collect()} == {0}


def test_open_pairs_hold_all_similar_ones():
    rnd = random.Random(12)
    texts = []
    for _ in range(25):
        base = _text(rnd, rnd.randint(20, 150))
        texts += [" ".join(base), " ".join([*base[:5], "new", *base[5:]]), " ".join(base[4:])]
    _, size, bins = zip(*map(sketch, texts))
    component = np.array([i if i % 5 else 0 for i in range(len(texts))])
    found = [tuple(sorted((i, int(j)))) for i, partners in open_pairs(
        component, np.array(size), np.frombuffer(b"".join(bins), np.uint8).reshape(-1, BINS)) for j in partners]
    similar = {(i, j) for j in range(len(texts)) for i in range(j)
               if component[i] != component[j] and similarity(texts[i], texts[j])}
    assert len(found) == len(set(found)) < 200 and similar <= set(found)


def test_similarity_counts_shingles_aligned_in_order():
    rnd = random.Random(6)
    a, b = _text(rnd, 200), _text(rnd, 30)
    assert similarity(" ".join(a), " ".join(a[:100] + b + a[100:])) == pytest.approx((196 - 4) / (226 + 4))
    assert similarity(" ".join(a), " ".join(a[100:] + a[:100])) == 0
    assert similarity("x x x x x x x", "x x x x x x x") == 1


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5)]
    random.Random(1).shuffle(links)
    out = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert out == {i: 1 for i in range(1, 301)} | {i: 1000 for i in range(1000, 1300)}


def test_odd_rows(documents):
    text = " ".join(_text(random.Random(8)))
    rows = [(1, None), (1, None), (2, ""), (3, ""), (None, text), (7, text), (7, text), (8, text), (9, "one two")]
    found = sorted((r.doc_id, r.class_id) for r in classes(documents(rows)).collect() if r.doc_id)
    assert found == [(1, 1), (1, 1), (2, 2), (3, 3), (7, 7), (7, 7), (8, 7), (9, 9)]
    assert sorted(r.doc_id or 0 for r in keep_first(documents(rows)).collect()) == [0, 1, 2, 3, 7, 9]
    assert keep_first(documents([])).count() == 0
