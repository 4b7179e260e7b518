import hashlib

from ledgerflow.llm.merkle import edited_paragraphs, fingerprint_edits, with_tree


def test_next_document_and_edit(documents):
    rows = [(i, f"{i} " + "wörd " * (i % 40) + "\nend", "s") for i in range(0, 900, 3)]
    out = {r.doc_id: r for r in fingerprint_edits(documents(rows)).collect()}
    order = sorted(rows, reverse=True)
    assert len(out) == len(rows)
    for (i, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[i].n_chars == len(text)


def test_likeness_tells_edits_from_other_texts(documents):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "s") for i in range(20)]
    for r in fingerprint_edits(documents(rows)).collect():
        assert r.near_edited > 0.5 > 0.1 > r.near_next


def test_roots_equal_only_for_equal_texts_and_locate_edits(documents):
    texts = ["a b\nc d\ne", "a b\nc d\ne", "a b\nc  d\ne", "a b\nc d\ne\n", " a b\nc d\ne", "", None, "\n"]
    df = with_tree(documents([(i, t, "s") for i, t in enumerate(texts)]), "text", "t")
    roots = [r.t_root for r in df.orderBy("doc_id").collect()]
    assert roots[0] == roots[1] and roots[5] == roots[6] and len(set(roots)) == 6
    pair = documents([(1, "a b\nc d\ne", "a b\nc x d\ne")])
    both = with_tree(with_tree(pair, "text", "old"), "source", "new")
    assert both.select(edited_paragraphs("old", "new")).first()[0] == [1]


def test_odd_tables(documents):
    assert fingerprint_edits(documents([])).count() == 0
    rows = [(1, None, None), (1, None, None), (None, "x", None), (5, "y" * 50_000, None)]
    out = fingerprint_edits(documents(rows)).collect()
    assert sorted(r.n_chars for r in out) == [0, 0, 1, 50_000]
