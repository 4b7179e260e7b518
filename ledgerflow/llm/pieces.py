"""Encoding texts as pieces of a SentencePiece vocabulary, and back.

A text is cut into words and punctuation; the space before one is the mark that
SentencePiece pieces start with. Each distinct marked word is segmented once
per task by Viterbi search. The words are taken in sorted order, which is
a depth-first walk through the trie of all words: the forward scores of the
prefix shared with the word before are kept, and only new letters are scored.

A piece's score is Zipf's law on its rank in the vocabulary. Characters that no
piece covers are written as bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from ledgerflow.llm.texts import with_array_columns, with_text_columns

MARK = "▁"
MODEL = "piece_bpe_32k.model"
WORD = re.compile(r" ?\w+| ?[^\w \n]+| |\n")
BYTE = re.compile("<0x[0-9A-F]{2}>")

# Distinct words remembered by a task.
REMEMBERED = 200_000


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a model file, by id; by default the 32k model in the folder TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


class Encoder:
    """Segments words into the pieces of a vocabulary and remembers their ids, as int32 bytes."""

    def __init__(self, pieces: list[str]):
        written = [np.int32(i).tobytes() for i in range(len(pieces))]
        self.bytes = {int(p[3:5], 16): written[i] for i, p in enumerate(pieces) if BYTE.fullmatch(p)}
        # Marks are spaces here; a mark character that stands in a text is written as bytes.
        self.ids = {p.replace(MARK, " "): written[i] for i, p in enumerate(pieces) if not re.fullmatch("<[^>]*>", p)}
        self.cost = {p: math.log(2 + rank) for rank, p in enumerate(self.ids)}
        # The pieces as nested dicts, letter by letter; where a piece ends, "" holds its cost and ids.
        self.trie: dict = {}
        for piece, cost in self.cost.items():
            node = self.trie
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = cost, self.ids[piece]
        self.byte_cost = 8 * math.log(2 + len(pieces))
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Remember the ids of some words."""
        # For each prefix of the current word: its least cost, where its last piece starts and the ids of
        # that piece, and the pieces begun inside it.
        best, last, begun, before = [0.0], [(0, b"")], [[]], ""
        trie, byte_cost = self.trie, self.byte_cost
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], last[shared + 1:], begun[shared + 1:]
            for letter in word[shared:]:
                least, ids, going = math.inf, None, []
                for node, start in (*begun[-1], (trie, len(best) - 1)):
                    node = node.get(letter)
                    if node is not None:
                        going.append((node, start))
                        if "" in node:
                            cost, own = node[""]
                            cost += best[start]
                            if cost < least:
                                least, ids, chosen = cost, own, start
                if best[-1] + byte_cost < least:
                    least, ids, chosen = best[-1] + byte_cost, b"".join([self.bytes[b] for b in letter.encode()]), len(best) - 1
                best.append(least)
                last.append((chosen, ids))
                begun.append(going)
            before = word
            at, cut = len(word), []
            while at:
                at, ids = last[at]
                cut.append(ids)
            self.known[word] = b"".join(reversed(cut))

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        cut = [None if t is None else WORD.findall(f" {t}") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(set().union(*filter(None, cut)).difference(self.known))
        return [None if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                for words in cut]


def decode(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Join the pieces of each list and drop the first mark; bytes that are no text become replacement characters."""
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int32)
    # The bytes of the pieces of all lists lie side by side: each text is one stretch of them.
    taken = pieces.take(ids.flatten())
    _, places, data = taken.buffers()
    places = np.frombuffer(places, np.int32)[:len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places[np.r_[0, ends]]), data])
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), pc.utf8_slice_codeunits(texts, 1))


def piece_texts(pieces: list[str]) -> pa.Array:
    return pa.array([bytes([int(p[3:5], 16)]) if BYTE.fullmatch(p) else p.replace(MARK, " ").encode()
                     for p in pieces], pa.binary())


_ENCODERS: dict[int, Encoder] = {}


def _encoder(pieces: list[str]) -> Encoder:
    """One encoder for each vocabulary and Python worker: later tasks know the words of earlier ones."""
    key = hash(tuple(pieces))
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(pieces)
    return _ENCODERS[key]


def encode_texts(df: DataFrame, text: str = "text", ids: str = "piece_ids",
                 pieces: list[str] | None = None) -> DataFrame:
    """Append the piece ids of a text column as array<int>; null texts have null, empty ones one mark."""
    shared = df.sparkSession.sparkContext.broadcast(pieces or read_pieces())
    encoder: list[Encoder] = []

    def work(texts):
        if not encoder:
            encoder.append(_encoder(shared.value))
        found = encoder[0].encode(texts)
        sizes = [0 if x is None else len(x) for x in found]
        values = np.concatenate([x for x in found if x is not None] or [np.empty(0, np.int32)])
        return [pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values, pa.int32()),
            mask=pa.array([x is None for x in found]))]

    return with_text_columns(df, text, work, f"`{ids}` array<int>")


def decode_ids(df: DataFrame, ids: str = "piece_ids", text: str = "decoded",
               pieces: list[str] | None = None) -> DataFrame:
    """Append the text of an array of piece ids (null for null)."""
    shared = df.sparkSession.sparkContext.broadcast(piece_texts(pieces or read_pieces()))
    return with_array_columns(df, ids, lambda column: [decode(column, shared.value)], f"`{text}` string")
