import tracemalloc

import pyarrow as pa
import pytest

from ledgerflow.llm.pieces import Encoder, decode, decode_ids, encode_texts, piece_texts, read_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return read_pieces()


def test_round_trip_of_odd_texts(documents, vocabulary):
    texts = ["The cat sat.", "", " ", "  two  spaces ", "line\n\nends\n", "mark ▁ and ▁▁", "語と\t\r\x00 🎉", "é" * 3000,
             "<s> <0x41> </s>", None, "The cat sat."]
    df = documents([(i, t) for i, t in enumerate(texts)])
    out = decode_ids(encode_texts(df, pieces=vocabulary), pieces=vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in out] == texts
    assert out[0].piece_ids == out[-1].piece_ids and out[9].piece_ids is None
    assert encode_texts(documents([]), pieces=vocabulary).count() == 0


def test_shared_prefixes_give_the_cheapest_pieces(vocabulary):
    """Against scoring every way to cut each word on its own."""
    words = [" car", " cart", " carts", " care", "care", " xqz", " theatre", " theater", " the"]
    encoder = Encoder(vocabulary)

    def cheapest(word):
        if not word:
            return 0.0
        costs = [encoder.cost[word[:k]] + cheapest(word[k:]) for k in range(1, len(word) + 1) if word[:k] in encoder.cost]
        return min(costs, default=float("inf"))

    encoder.learn(set(words))
    for word in words:
        if word[0] == " ":
            ids = encoder.encode([word[1:]])[0]
            names = [vocabulary[i].replace("▁", " ") for i in ids]
            assert sum(encoder.cost[n] for n in names) == pytest.approx(cheapest(word))
            assert decode(pa.array([ids]), piece_texts(vocabulary)).to_pylist() == [word[1:]]


def test_memory_grows_with_the_length_of_a_word(vocabulary):
    """A file written as one word, as encoded attachments are."""
    word = "Zm9vYmFyé0" * 20_000
    tracemalloc.start()
    ids = Encoder(vocabulary).encode([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert decode(pa.array([ids]), piece_texts(vocabulary)).to_pylist() == [word]
    assert peak < 400_000_000


def test_ids_in_any_order_decode(vocabulary):
    ids = pa.array([[], None, [3 + 0x20, 3 + 0xC3], [3 + 0x20, 3 + 0xC3, 3 + 0xA9]], pa.list_(pa.int32()))
    assert decode(ids[1:], piece_texts(vocabulary)).to_pylist() == [None, "\ufffd", "é"]
