import numpy as np

from ledgerflow.llm.language import forward, identify, lattices, piece_hashes, train

# Made-up words of two invented languages.
NORTH = ["skarn", "velt", "brog", "thask", "krell", "dorn"]
SOUTH = ["amila", "sorea", "luvia", "pelano", "iora", "tasela"]


def _text(words, i, n=12):
    return " ".join(words[(i * 7 + j * 5) % len(words)] + words[(i + j) % len(words)] for j in range(n)) + "."


def test_forward_sums_every_segmentation():
    known = {"▁": .1, "a": .2, "b": .3, "ab": .15, "▁a": .05}
    pieces = piece_hashes(list(known))
    chance = np.zeros((len(pieces) + 2, 1))
    for piece, p in known.items():
        chance[np.searchsorted(pieces, piece_hashes([piece]))] = p
    chance[-2] = .01
    total = {}
    words = ["ab", "a", "bz"]
    for members, found in lattices(words, pieces):
        total |= zip([words[i] for i in members], forward(found, chance)[-1][:, 0])
    assert np.allclose([total[w] for w in words],
                       [.1 * .2 * .3 + .1 * .15 + .05 * .3, .1 * .2 + .05, .1 * .3 * .01])


def test_tells_new_texts_apart(documents):
    schema = "doc_id bigint, text string, lang string"
    known = documents([(i, _text(NORTH if i % 2 else SOUTH, i), "no" if i % 2 else "so") for i in range(60)], schema)
    model = train(known)
    new = documents([(i, _text(NORTH if i % 2 else SOUTH, i + 1000), None) for i in range(40)], schema)
    for r in identify(new, model).collect():
        assert r.lang_pred == ("no" if r.doc_id % 2 else "so") and r.score > 0.9


def test_odd_texts_and_tables(documents):
    schema = "doc_id bigint, text string, lang string"
    known = documents([(1, _text(NORTH, 1), "no"), (2, None, "so"), (None, "x", None)], schema)
    odd = documents([(1, None), (2, ""), (3, "12 %"), (4, "q" * 100_000), (4, "語")], schema)
    out = sorted((r.doc_id, r.lang_pred) for r in identify(odd, train(known)).collect())
    assert [x for _, x in out[:3]] == ["und"] * 3 and len(out) == 5 and out[4][1] != "und"
    nothing = train(documents([], schema))
    assert {r.lang_pred for r in identify(odd, nothing).collect()} == {"und"}


def test_learns_all_of_long_runs_of_letters(documents):
    """Made-up texts without spaces that differ only after their first 24 letters."""
    schema = "doc_id bigint, text string, lang string"
    run = lambda words, i: "amilavelt" * 3 + _text(words, i, 4).replace(" ", "").replace(".", "")
    rows = [(i, run(NORTH if i % 2 else SOUTH, i), "no" if i % 2 else "so") for i in range(40)]
    found = identify(documents(rows, schema), train(documents(rows, schema))).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in found)
