import hashlib
import random
import re

import numpy as np

from ledgerflow.llm import passages
from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.passages import WINDOW, remove_repeats


def _by_hand(rows):
    """Each window's smallest document, from all windows of all texts."""
    first, out = {}, []
    cut = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    for i, words in cut:
        for k in range(len(words) - WINDOW + 1):
            w = tuple(words[k:k + WINDOW])
            first[w] = min(i, first.get(w, i))
    for i, words in cut:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if first[tuple(words[k:k + WINDOW])] < i:
                gone |= set(range(k, k + WINDOW))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def _found(documents, rows):
    return sorted(tuple(r) for r in remove_repeats(documents(rows)).collect())


def test_index_finds_all_repeats():
    rnd = np.random.default_rng(1)
    symbols = np.r_[rnd.integers(0, 4, 400), 0]
    index = FmIndex(symbols)
    starts = np.array([i for i in range(395) if symbols[i:i + 4].all()])
    which, low, high = index.repeated(symbols, starts, 4)
    count = {i: sum((symbols[j:j + 4] == symbols[i:i + 4]).all() for j in starts) for i in starts}
    assert dict(zip(starts[which].tolist(), (high - low).tolist())) == {i: n for i, n in count.items() if n > 1}


def test_equals_a_search_of_all_windows(documents):
    rnd = random.Random(9)
    words = [a + b for a in "bdfgkl" for b in ["a", "e", "in", "orta"]]
    passages = [[rnd.choice(words) for _ in range(rnd.randint(10, 40))] for _ in range(12)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rnd.randint(0, 4)):
            text += rnd.choice(passages)[rnd.randint(0, 5):] if rnd.random() < .5 else [
                rnd.choice(words) for _ in range(rnd.randint(1, 40))]
        rows.append((i, rnd.choice(["", " "]) + rnd.choice([" ", "\n", " \t"]).join(text)))
    rnd.shuffle(rows)
    assert _found(documents, rows) == _by_hand(rows)


def test_periodic_and_odd_texts(documents):
    rows = [(1, None), (2, ""), (3, "a " * 40), (4, "a " * 14), (5, "a b " * 3000), (6, "b a " * 10),
            (7, "x y " * 13), (8, "x y " * 12), (9, "a " * 12)]
    assert _found(documents, rows) == _by_hand(rows)
    again = documents([(3, "a " * 40), (3, "a " * 40), (3, "b " + "a " * 40), (None, "a " * 40)])
    assert {r.n_removed for r in remove_repeats(again).collect()} == {0}
    assert remove_repeats(documents([])).count() == 0


def test_a_passage_in_a_third_of_all_documents(documents, monkeypatch):
    """Its windows are dealt over all shards; the words around it differ in each document."""
    monkeypatch.setattr(passages, "COMMON", 20)
    rnd = random.Random(12)
    licence = " ".join(f"clause{i}" for i in range(30))
    own = lambda n: " ".join(rnd.choice("abcdefgh") * 2 for _ in range(n))
    rows = [(i, f"{own(9)} {licence if i % 3 == 0 else own(20)} {own(9)}") for i in range(240)]
    rows += [(300, rows[0][1]), (301, rows[1][1]), (302, "short text"), (303, "short text")]
    assert _found(documents, rows) == _by_hand(rows)
