import random

from ledgerflow.llm.toxicity import score_texts, train

LABELS = "doc_id bigint, toxic int, note string"


def _rows(count, seed):
    """Made-up texts; the odd ones hold one of two invented insults."""
    rnd = random.Random(seed)
    for i in range(count):
        words = [f"w{rnd.choice('abcdefgh')}{rnd.choice('abcdefgh')}" for _ in range(40)]
        if i % 2:
            words[rnd.randrange(40)] = rnd.choice(["Grumblehead", "snotwit"])
        yield i, " ".join(words)


def test_held_out_accuracy_and_sparse_weights(documents):
    known = list(_rows(400, 1))
    model = train(documents(known), documents([(i, i % 2) for i, _ in known], LABELS))
    assert len(model.buckets) < 300
    scored = score_texts(documents(list(_rows(200, 2))), model, score="rows_score").collect()
    assert sum((r.rows_score >= 0.7) == bool(r.doc_id % 2) for r in scored) >= 196


def test_odd_rows(documents):
    labels = documents([(1, 1), (1, 0), (1, 1), (2, None), (None, 1), (9, 0)], LABELS)
    docs = documents([(1, None), (1, "x"), (2, ""), (None, "y " * 50_000), (3, "a b")])
    out = score_texts(docs, train(docs, labels)).collect()
    assert len(out) == 5 and all(0 <= r.score <= 1 for r in out)
    empty = train(documents([]), documents([], LABELS))
    assert {r.score for r in score_texts(docs, empty).collect()} == {0.5}
