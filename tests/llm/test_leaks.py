import pytest

from ledgerflow.llm import leaks

# An invented question.
ITEM = ("A baker named Mara sells 12 loaves for 3 dollars each and gives 5 kg of flour to Tom. "
        "How much money does Mara have after 12 loaves are sold?")
BENCHMARK = "item_id bigint, text string, note string"


@pytest.fixture
def benchmark(documents):
    return documents([(1, ITEM), (2, "short item here"), (3, None), (4, "")], BENCHMARK)


def _found(documents, benchmark, text):
    return [(r.item_id, r.changed) for r in leaks.leaked_items(documents([(1, text)]), benchmark).collect()]


def test_finds_copies_and_new_figures(documents, benchmark):
    around = "some text before. {} Some text after"
    assert _found(documents, benchmark, around.format(ITEM)) == [(1, 0)]
    assert _found(documents, benchmark, around.format(ITEM.upper())) == [(1, 0)]
    other = ITEM.replace("12", "70").replace("Mara", "Ines").replace("5 kg", "9 lb")
    assert _found(documents, benchmark, around.format(other)) == [(1, 4)]
    # The same figure stands for two of the item's: another question.
    mixed = ITEM.replace("12 loaves for", "8 loaves for").replace("after 12", "after 9")
    assert _found(documents, benchmark, around.format(mixed)) == []
    assert _found(documents, benchmark, "a short item here too") == [(2, 0)]


def test_new_figures_may_be_equal_or_partly_kept(documents, benchmark):
    equal = ITEM.replace("12", "5").replace("3 dollars", "5 dollars")
    assert _found(documents, benchmark, equal) == [(1, 2)]
    assert _found(documents, benchmark, ITEM.replace("after 12", "after 9")) == [(1, 1)]


def test_finds_copies_of_items_without_plain_words(documents):
    # Invented tasks.
    items = [(1, "Compute 12 + 7 * 3 - 45 / 9"), (2, "Add 3 kg 4 kg 5 kg 6 kg 7 kg 8 kg 9 kg")]
    docs = documents([(i, f"so we Compute this. {text}. And more") for i, text in items] + [(3, "Compute 12 + 8 * 3 - 45 / 9")])
    found = leaks.leaked_items(docs, documents(items, BENCHMARK)).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(1, 1, 0), (2, 2, 0)]


def test_finds_a_long_passage_of_a_longer_item(documents):
    words = [f"{a}{b}" for a in "bcdfgh" for b in "klmnopqrst"]
    docs = documents([(n, "before it " + " ".join(words[20:20 + n]) + " after it") for n in (12, 13, 25)])
    found = leaks.leaked_items(docs, documents([(1, " ".join(words))], BENCHMARK)).collect()
    assert sorted(r.doc_id for r in found) == [13, 25]


def test_leaves_other_documents_alone(documents, benchmark):
    rows = [(1, None), (1, None), (2, ""), (3, ITEM[:40]), (4, "loaves and flour " * 20_000), (5, ITEM), (None, "x")]
    kept = leaks.without_leaks(documents(rows, "doc_id bigint, text string, leak string"), benchmark)
    assert kept.columns == ["doc_id", "text", "leak"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 3, 4]
    assert leaks.without_leaks(documents([]), benchmark).count() == 0
    assert leaks.leaked_items(documents(rows), documents([], BENCHMARK)).count() == 0


def test_blocks_cover_the_whole_benchmark(documents, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 30)
    items = [(i, f"item {'abcdefghij'[i]} " + " ".join(f"{'abcdefghij'[i]}{c}" for c in "klmnopqrstuv")) for i in range(10)]
    docs = documents([(i, t) for i, t in items])
    found = leaks.leaked_items(docs, documents(items, BENCHMARK)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(10)]
