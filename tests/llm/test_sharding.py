from collections import Counter, defaultdict

from ledgerflow.llm.sharding import interleave


def test_shards_are_even_and_hold_the_mixture(documents):
    rows = [(i, f"text {i}", "large" if i % 3 else f"s{i % 5}") for i in range(3000)]
    source = {i: s for i, _, s in rows}
    out = interleave(documents(rows), shards=8, cells=7).collect()
    assert sorted(r.doc_id for r in out) == list(range(3000))
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {375}
    large = Counter(r.shard for r in out if source[r.doc_id] == "large")
    assert len(large) == 8 and max(large.values()) - min(large.values()) <= 6


def test_nulls_repeats_and_uneven_counts(documents):
    rows = [(1, None, None), (1, None, None), (None, "é", ""), (2, "", "a"), (3, "x" * 100_000, "a")]
    out = interleave(documents(rows), shards=3).collect()
    assert sorted(r["size"] for r in out) == [1, 1, 1, 3, 100_001]
    assert sorted(Counter(r.shard for r in out).values()) == [1, 2, 2]
    assert interleave(documents([])).count() == 0
