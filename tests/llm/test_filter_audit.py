"""The steps of all filter orders equal those of filters applied one after the other."""

import itertools
import random
import re

from ledgerflow.llm.diagram import Diagram, swaps
from ledgerflow.llm.filter_audit import FILTERS, audit_filters


def _failures(rows, text, doc_id):
    words = re.findall(r"[^ \t-\r]+", text)
    return {name for name, failed in zip(FILTERS, (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search(r"[#$%&*|]", text), any(t == text and i < doc_id for i, t, _ in rows))) if failed}


def _by_hand(rows, labels):
    rows = [(i, t or "", s or "") for i, t, s in rows]
    fails = [(s, i, _failures(rows, t, i)) for i, t, s in rows]
    out = []
    for part in {s for s, _, _ in fails}:
        mine, steps, total = [(i, f) for s, i, f in fails if s == part], [], dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone),
                              sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                              *[sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]))
        out += [(*row, total[name]) for name, *row in steps]
    return sorted(out)


def test_swaps_pass_through_all_orders():
    diagram = Diagram(4, {0: (1,), 5: (2,), 10: (3,)})
    orders = {tuple(diagram.order)}
    for level in swaps(4):
        diagram.swap(level)
        orders.add(tuple(diagram.order))
    assert (len(orders), len(list(swaps(4)))) == (24, 23)


def test_equals_filters_one_after_the_other(spark, documents):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdeé", k=4)) for _ in range(300)]
    texts = [None, "", "\x1c", " \n ", "A" * 30 + "　b" * 60]
    for _ in range(60):
        pool = rnd.sample(words, rnd.choice([20, 80, 300])) + rnd.choice([[], ["ABCD"] * 30, ["5%"], ["a|b"]])
        texts.append(rnd.choice([" ", "\n", "\t "]).join(rnd.choices(pool, k=rnd.choice([10, 49, 50, 90]))))
    rows = [(i, rnd.choice(texts), rnd.choice(["a", "b", "", None])) for i in range(200)]
    # One document comes twice, and one text from all sources.
    rows += [rows[0], rows[0]] + [(300 + i, texts[9], s) for i, s in enumerate(["a", "b", None] * 9)]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 220, 2)}
    found = audit_filters(documents(rows), spark.createDataFrame(
        [(i, *marks, "x") for i, marks in labels.items()], "doc_id bigint, quality int, toxic int, part string"))
    assert sorted(tuple(r) for r in found.collect()) == _by_hand(rows, labels)


def test_no_documents_and_no_ids(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(documents([]), labels).count() == 0
    found = audit_filters(documents([(None, "x", "a"), (None, "x", "a"), (1, "x", "a")]), labels)
    assert {r.removed for r in found.filter("filter_order = 'EABCD' and step = 1").collect()} == {0}
