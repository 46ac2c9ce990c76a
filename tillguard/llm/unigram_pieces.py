"""Encoding and decoding with SentencePiece vocabularies by the unigram model.

The best segmentation is the path of pieces with the highest sum of log
scores. Pieces are found by a double-array trie over UTF-8 bytes; characters
without a piece fall back to byte pieces. A blank takes the place of the
white-space marker, so a marker that a text itself contains is kept apart and
decoding returns the text exactly."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table

MARKER = "▁"
#: Log score of a character without a piece, below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Units with more bytes are segmented one by one.
LONG_UNIT = 64
#: Segmented units that a worker remembers.
REMEMBERED = 800_000


class DoubleArrayTrie:
    """A trie in two arrays: the child of state ``s`` for byte ``c`` is
    ``base[s] + c`` if ``check`` names ``s`` there. ``value`` has the number of
    the key that ends at a state, or -1."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, key in enumerate(keys):
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = number
        size = 2 * len(children) + 512
        taken = bytearray(size)
        taken[0] = 1
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.value[0] = ends.get(0, -1)
        queue, free = [(0, 0)], 1
        for node, state in queue:
            codes = sorted(children[node])
            if not codes:
                continue
            slot = taken.find(0, max(free, codes[0] + 1))
            while any(taken[slot - codes[0] + c] for c in codes[1:]):
                slot = taken.find(0, slot + 1)
            if len(codes) == 1:
                free = max(free, slot - 256)
            self.base[state] = slot - codes[0]
            for c in codes:
                to = slot - codes[0] + c
                taken[to] = 1
                self.check[to] = state
                self.value[to] = ends.get(children[node][c], -1)
                queue.append((children[node][c], to))
            if to + 512 > len(taken):
                more = len(taken)
                taken.extend(bytes(more))
                self.base = np.concatenate((self.base, np.zeros(more, np.int32)))
                self.check = np.concatenate((self.check, np.full(more, -1, np.int32)))
                self.value = np.concatenate((self.value, np.full(more, -1, np.int32)))


class PieceCoder:
    """Encodes and decodes texts with pieces, their log scores and their ids.

    ``byte_ids`` has the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int], byte_ids: list[int]):
        keys = [p.replace(MARKER, " ").encode() for p in pieces]
        self.trie = DoubleArrayTrie(keys)
        self.scores, self.ids = np.array(scores, float), np.array(ids, np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown = float(self.scores.min(initial=0.0)) - UNKNOWN_PENALTY
        # pieces that go on after a blank would tie neighbouring words together
        self.by_word = not any(b" " in k.lstrip(b" ") for k in keys)
        self.surface = [b""] * (max([*ids, *byte_ids]) + 1)
        for i, key in zip(ids, keys):
            self.surface[i] = key
        for b, i in enumerate(byte_ids):
            self.surface[i] = bytes([b])
        self.known: dict[str, bytes] = {}

    def units(self, text: str) -> list[str]:
        """Parts that can be segmented apart: a run of blanks and what follows."""
        text = " " + text
        return re.findall(" +[^ ]*", text) if self.by_word else [text]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        parts = [self.units(t) for t in texts]
        new = list({u for p in parts for u in p if u not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({u for p in parts for u in p})
        self.known.update(zip(new, self._segmented([u.encode("utf-8", "replace") for u in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    def _segmented(self, units: list[bytes]) -> list[bytes]:
        """Best segmentations, as bytes of 32-bit ids: the short units together,
        position by position, the long ones one by one."""
        out = [b""] * len(units)
        short = sorted((i for i, u in enumerate(units) if len(u) <= LONG_UNIT), key=lambda i: -len(units[i]))
        for i, u in enumerate(units):
            if len(u) > LONG_UNIT:
                out[i] = self._path(u, *self._search(u))
        if not short:
            return out
        size = np.array([len(units[i]) for i in short])
        start = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
        buffer = np.frombuffer(b"\0".join([units[i] for i in short]) + b"\0", np.uint8)
        best = np.full(len(buffer), -np.inf)
        best[start] = 0.0
        back, piece = np.zeros(len(buffer), np.int32), np.full(len(buffer), -1, np.int32)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for at in range(int(size[0])):
            n = int(np.searchsorted(-size, -at))  # units longer than this position
            begin = start[:n] + at
            begin = begin[best[begin] > -np.inf]
            lead = buffer[begin]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            lone = np.zeros(len(begin), bool)
            state, row, depth = np.zeros(len(begin), np.int32), np.arange(len(begin)), 0
            while len(row):
                to = base[state] + buffer[begin[row] + depth]
                fits = check[to] == state
                row, state = row[fits], to[fits]
                depth += 1
                ends = value[state] >= 0
                who, number = row[ends], value[state[ends]]
                lone[who[width[who] == depth]] = True
                self._better(best, back, piece, begin[who], depth, best[begin[who]] + self.scores[number], number)
            bare = begin[~lone]
            for w in range(1, 5):
                some = bare[width[~lone] == w]
                self._better(best, back, piece, some, w, best[some] + self.unknown, np.full(len(some), -1, np.int32))
        # walk back from all ends together and mark where pieces begin
        begins, number = np.zeros(len(buffer) + 1, np.int32), np.zeros(len(buffer), np.int32)
        end, first = start + size, start
        while len(end):
            length, last = back[end], piece[end]
            end = end - length
            begins[end], number[end] = 1, np.where(last >= 0, self.ids[last], 0)
            for w in range(4):
                lone = end[(last < 0) & (length > w)] + w
                begins[lone], number[lone] = 1, self.byte_ids[buffer[lone]]
            more = end > first
            end, first = end[more], first[more]
        place = 4 * np.concatenate(([0], np.cumsum(begins)))
        data = number[begins[:-1] > 0].tobytes()
        for i, x, y in zip(short, place[start].tolist(), place[start + size].tolist()):
            out[i] = data[x:y]
        return out

    @staticmethod
    def _better(best, back, piece, begin, length, score, number) -> None:
        end = begin + length
        more = score > best[end]
        best[end[more]], back[end[more]], piece[end[more]] = score[more], length, number[more]

    def _search(self, unit: bytes) -> tuple[list[int], list[int]]:
        """For each end in ``unit``, the length and number of the last piece."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best, back, piece = [float("-inf")] * (len(unit) + 1), [0] * (len(unit) + 1), [-1] * (len(unit) + 1)
        best[0] = 0.0
        for begin, here in enumerate(unit):
            if best[begin] == float("-inf"):
                continue
            width = 1 + (here >= 0xC0) + (here >= 0xE0) + (here >= 0xF0)
            lone, state = False, 0
            for end in range(begin, len(unit)):
                to = int(base[state]) + unit[end]
                if check[to] != state:
                    break
                state = to
                number = int(value[state])
                if number >= 0:
                    length = end + 1 - begin
                    lone |= length == width
                    if (score := best[begin] + scores[number]) > best[end + 1]:
                        best[end + 1], back[end + 1], piece[end + 1] = score, length, number
            if not lone and best[begin] + self.unknown > best[begin + width]:
                best[begin + width], back[begin + width], piece[begin + width] = best[begin] + self.unknown, width, -1
        return back, piece

    def _path(self, unit: bytes, back: list[int], piece: list[int]) -> bytes:
        parts, end = [], len(unit)
        while end:
            length, number = back[end], piece[end]
            parts.append(self.ids[number:number + 1] if number >= 0 else self.byte_ids[list(unit[end - length:end])])
            end -= length
        return np.concatenate(parts[::-1]).tobytes()


def read_pieces(model_file: str) -> tuple[list[str], list[float], list[int], list[int]]:
    """Pieces, log scores, ids and byte ids of a SentencePiece model with byte
    fallback. Models whose scores are merge ranks get log probabilities by
    Zipf's law over the ranks."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (
        model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        rank = np.empty(len(scores))
        rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
        scores = -np.log(rank * np.sum(1 / rank))
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return [model.id_to_piece(i) for i in ids], scores.tolist(), ids, byte_ids


_coders: dict[int, PieceCoder] = {}


def encoded(docs: DataFrame, model_file: str, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` and whether decoding them gave the
    text back. Null texts are empty and have no pieces but the leading blank's."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_pieces(model_file))
    key = vocabulary._jbroadcast.id()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _coders:
            _coders.clear()
            _coders[key] = PieceCoder(*vocabulary.value)
        coder = _coders[key]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = coder.encode_all(texts)
                same = [coder.decode(ids) == t for ids, t in zip(found, texts)]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(same)], schema=pa.schema(
                    [*part.schema, pa.field(column, lists.type), pa.field("restored", pa.bool_())]))

    rows = docs.drop(column, "restored")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(add, f"{kinds}, `{column}` array<int>, restored boolean")


def piece_model() -> str:
    """The 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded(docs, piece_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "restored", "piece_ids")
