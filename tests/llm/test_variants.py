"""Pairs of near words equal a comparison of all pairs; made-up words over few letters give many of them."""

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm import variants
from ledgerflow.llm.composition import acceptor, one_edit_pairs


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _by_hand(texts, letters=7, ratio=10):
    words = Counter(w.translate({i: i + 32 for i in range(65, 91)})
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= letters and n >= 2}
    rows, form = {}, {}
    for w, n in words.items():
        near = [v for v in words if _near(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
        rows[w] = n, len(near), words.get(form[w])
    out = []
    for w, row in rows.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, *row))
    return sorted(out)


def test_composition_finds_all_pairs_once():
    rnd = random.Random(1)
    for _ in range(60):
        rows = sorted({(rnd.randint(0, 3), "".join(rnd.choices("abé", k=rnd.randint(0, 6)))) for _ in range(50)})
        text = np.frombuffer("".join(w for _, w in rows).encode("utf-32-le"), np.uint32)
        found = one_edit_pairs(acceptor(text, np.array([len(w) for _, w in rows]), np.array([g for g, _ in rows])))
        assert sorted(tuple(sorted(p)) for p in zip(*[side.tolist() for side in found])) == [
            (i, j) for i, (g, w) in enumerate(rows) for j, (h, v) in enumerate(rows) if i < j and g == h and _near(w, v)]


def test_equals_a_comparison_of_all_words(documents, monkeypatch):
    monkeypatch.setattr(variants, "COMPOSED", 5)
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abNéÉ", k=rnd.randint(6, 9))) for _ in range(300)]
    weights = [10 ** rnd.uniform(0, 3.5) for _ in words]
    texts = [rnd.choice([" ", "-", "€", "1"]).join(rnd.choices(words, weights, k=300)) for _ in range(60)]
    texts += [None, "", "aaaaaaa " * 3000 + "aaaaaaaa " * 40 + "aaaaaaaaa " * 3, texts[0], "x" * 20_000 + " " + "x" * 20_000,
              "x" * 20_001 + " " + "x" * 20_001]
    expected = _by_hand(texts)
    assert any(form and root != form for _, form, root, *_ in expected)
    found = variants.group_variants(documents([(i % 50, t) for i, t in enumerate(texts)]))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_no_documents(documents):
    assert variants.group_variants(documents([])).count() == 0
    assert variants.group_variants(documents([(None, None), (1, "")])).count() == 0
