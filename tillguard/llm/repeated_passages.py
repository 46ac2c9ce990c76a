"""Removal of passages that occur more than once in a corpus, byte-exact.

A string of ``LENGTH`` bytes is repeated when it starts anywhere else too.
Sorting every suffix of a corpus would move each text hundreds of times, so
strings are first put together by an anchor: the lowest hash among the short
grams inside a string. Equal strings have equal anchors at equal places, and
neighbouring strings mostly share theirs, so they travel as one segment. Within
an anchor's group the texts after and before it are ordered by deep-shallow
suffix sorting, and the prefixes that neighbours share tell which strings
occur twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, stored, whole_groups, whole_text
from .suffix_order import deep_shallow_order

LENGTH = 400
GRAM = 50
#: Bytes whose grams are hashed at once, as a power of two.
CHUNK_BITS = 20
#: Distinct segments of one anchor that a task sorts; larger groups are compared string by string.
GROUP_SIZE = 20_000
#: A segment with more than this part of all rows is looked up without a shuffle; there are fewer than 1 / COMMON such.
COMMON = 0.001

_random = np.random.default_rng(5)
_LETTERS = _random.integers(1, 1 << 63, (2, 256), np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _Roller:
    """Position-independent 64-bit hashes of any substring of a chunk."""

    def __init__(self, kind: int, size: int):
        self.letters = _LETTERS[kind]
        self.up = self._powers(_FACTORS[kind], size)
        self.down = self._powers(pow(_FACTORS[kind], -1, 1 << 64), size)

    @staticmethod
    def _powers(factor: int, size: int) -> np.ndarray:
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.up[:len(data)], dtype=np.uint64)))

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.down[start]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


_rollers: list[_Roller] = []


def rollers() -> list[_Roller]:
    if not _rollers:
        _rollers.extend(_Roller(kind, 1 << CHUNK_BITS) for kind in (0, 1))
    return _rollers


def segments(data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of the texts that lie end to end in ``data``: the text's number,
    the first string's start, how many strings follow one another with the same
    anchor, the anchor's place and hash, and two hashes of the segment."""
    first, second = rollers()
    none = (np.zeros(0, np.int64),) * 5 + (np.zeros(0, np.uint64),) * 2
    if len(data) < LENGTH:
        return none
    sums = first.sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = first.of(sums, at, at + GRAM)
    # the hash's high bits, then the place from the back: of equal grams the last one is lowest
    low = np.uint64((1 << CHUNK_BITS) - 1)
    packed = (grams & ~low) | (low - at.astype(np.uint64))
    span = LENGTH - GRAM + 1
    blocks = np.concatenate((packed, np.full(-len(packed) % span, ~np.uint64(0)))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(packed) - span + 1
    anchor = (low - (np.minimum(ahead[:n], behind[span - 1:span - 1 + n]) & low)).astype(np.int64)
    ends = np.cumsum(size)
    text = np.repeat(np.arange(len(size)), size)[:n]
    whole = np.flatnonzero(np.arange(n) + LENGTH <= ends[text])
    if not len(whole):
        return none
    cut = np.flatnonzero((np.diff(whole) != 1) | (np.diff(anchor[whole]) != 0) | (np.diff(text[whole]) != 0)) + 1
    begin = np.concatenate(([0], cut))
    count = np.diff(np.concatenate((begin, [len(whole)])))
    start = whole[begin]
    end = start + count + LENGTH - 1
    place = anchor[start]
    other = second.sums(data)
    return text[start], start, count, place, grams[place].view(np.int64), first.of(sums, start, end), second.of(other, start, end)


def _chunks(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts joined up to the chunk size; longer ones in parts that overlap so
    that each string lies in exactly one part."""
    rows, offsets, parts, total = [], [], [], 0
    room = 1 << CHUNK_BITS
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), room - LENGTH + 1):
            part = text[at:at + room]
            if total + len(part) > room:
                yield rows, offsets, parts
                rows, offsets, parts, total = [], [], [], 0
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            total += len(part)
    if parts:
        yield rows, offsets, parts


SEGMENT_COLUMNS = "doc_id long, text_hash long, start int, strings int, place int, anchor long, h1 long, h2 long"


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
        for rows, offsets, parts in _chunks([t.encode("utf-8", "replace") for t in batch["text"]]):
            size = np.array([len(p) for p in parts])
            text, start, count, place, anchor, h1, h2 = segments(np.frombuffer(b"".join(parts), np.uint8), size)
            row = np.array(rows)[text]
            begin = start - (np.cumsum(size) - size)[text] + np.array(offsets)[text]
            yield pd.DataFrame({
                "doc_id": ids[row], "text_hash": hashes[row], "start": begin.astype(np.int32),
                "strings": count.astype(np.int32), "place": (place - start).astype(np.int32), "anchor": anchor,
                "h1": h1.view(np.int64), "h2": h2.view(np.int64)})


def repeated_strings(texts: list[bytes], place: np.ndarray, strings: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For segments sorted by ``group``: which of each segment's strings also lie
    in another segment of its group, as a table of segments by strings.

    For a string that begins ``a`` bytes before the anchor, two segments agree
    when they share ``a`` bytes before it and the rest after it. Both orders and
    their shared prefixes turn this into equal class numbers."""
    n, span = len(texts), LENGTH - GRAM + 1
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [n]))
    sides = []
    after = [t[p + GRAM:p + LENGTH] for t, p in zip(texts, place)]
    ahead = [t[max(0, p - span + 1):p][::-1] for t, p in zip(texts, place)]
    for side in (ahead, after):
        rank, shared = np.empty(n, np.int64), np.empty(n, np.int64)
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            order, common = deep_shallow_order(side[lo:hi])
            rank[np.array(order) + lo] = np.arange(lo, hi)
            shared[lo:hi] = common
            shared[lo] = -1
        sides.append((rank, shared))
    (rank_l, shared_l), (rank_r, shared_r) = sides
    out = np.zeros((n, span), bool)
    for a in range(span):
        there = np.flatnonzero((a <= place) & (a > place - strings))
        if len(there) < 2:
            continue
        left = np.cumsum(shared_l < a)[rank_l[there]]
        right = np.cumsum(shared_r < span - 1 - a)[rank_r[there]]
        both = left * (n + 1) + right
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        twice = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        found = there[order[twice]]
        out[found, place[found] - a] = True
    return out


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and end column of each run of true values."""
    edge = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edge == 1)
    return row, begin, np.nonzero(edge == -1)[1]


def _sorted_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(batches, ["anchor"], GROUP_SIZE):
        marks = repeated_strings(frame["body"].tolist(), frame["place"].to_numpy(), frame["strings"].to_numpy(),
                                 frame["anchor"].to_numpy())
        row, begin, end = _runs(marks)
        yield pd.DataFrame({"h1": frame["h1"].to_numpy()[row], "h2": frame["h2"].to_numpy()[row],
                            "first": begin.astype(np.int32), "last": end.astype(np.int32)})


def _strings_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for body, count, h1, h2 in zip(batch["body"], batch["strings"], batch["h1"], batch["h2"]):
            digests = [hashlib.blake2b(body[i:i + LENGTH], digest_size=16).digest() for i in range(count)]
            yield pd.DataFrame({"string": digests, "h1": h1, "h2": h2, "first": np.arange(count, dtype=np.int32)})


def _bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = text.encode("utf-8", "replace")
            frame = pd.DataFrame([w.asDict() if hasattr(w, "asDict") else w for w in wanted])
            frame["body"] = [data[s:s + n + LENGTH - 1] for s, n in zip(frame["start"], frame["strings"])]
            yield frame[["anchor", "h1", "h2", "strings", "place", "crowd", "body"]]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``spans``) of texts with repeated strings: pairs
    of first and end byte, possibly overlapping."""
    found = stored(texts.mapInPandas(_cut, SEGMENT_COLUMNS))
    one = F.min(F.struct("doc_id", "text_hash", "start", "strings", "place", "anchor")).alias("one")
    distinct = stored(found.groupBy("h1", "h2").agg(F.count("*").alias("copies"), one)
                      .select("h1", "h2", "copies", "one.*"))
    copied = distinct.where("copies > 1").select("h1", "h2", F.lit(0).alias("first"), F.col("strings").alias("last"))
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # segments whose anchor has other segments too need their texts compared
    wanted = distinct.join(rivals, "anchor").groupBy("doc_id", "text_hash").agg(F.collect_list(
        F.struct("anchor", "h1", "h2", "start", "strings", "place", "crowd")).alias("wanted"))
    bodies = stored(texts.join(wanted, ["doc_id", "text_hash"]).select("text", "wanted").mapInPandas(
        _bodies, "anchor long, h1 long, h2 long, strings int, place int, crowd long, body binary"))
    close = (bodies.where(F.col("crowd") <= GROUP_SIZE).repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_sorted_groups, "h1 long, h2 long, first int, last int"))
    apart = bodies.where(F.col("crowd") > GROUP_SIZE).mapInPandas(
        _strings_apart, "string binary, h1 long, h2 long, first int")
    twice = apart.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    crowded = apart.join(twice, "string").select("h1", "h2", "first", (F.col("first") + 1).alias("last"))
    marks = stored(copied.union(close).union(crowded).groupBy("h1", "h2").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")))
    common = F.broadcast(distinct.where(F.col("copies") > COMMON * found.count()).select("h1", "h2"))
    everywhere = found.join(F.broadcast(marks.join(common, ["h1", "h2"])), ["h1", "h2"])
    elsewhere = found.join(common, ["h1", "h2"], "left_anti").join(marks, ["h1", "h2"])
    placed = everywhere.unionByName(elsewhere).select("doc_id", "text_hash", F.transform("runs", lambda r: F.struct(
        (F.col("start") + r["first"]).alias("begin"), (F.col("start") + r["last"] + LENGTH - 1).alias("end"))).alias("spans"))
    return placed.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def without_spans(data: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the bytes that spans cover, and the number of removed runs."""
    order = np.argsort(begin, kind="stable")
    kept, at, runs = [], 0, 0
    for b, e in zip(begin[order].tolist(), end[order].tolist()):
        if b > at or not runs:
            kept.append(data[at:b])
            runs += 1
        at = max(at, e)
    return b"".join([*kept, data[at:]]), runs


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, runs = text.encode("utf-8", "replace"), 0
            rest = data
            if spans is not None and len(spans):
                pairs = np.array([(s["begin"], s["end"]) for s in spans])
                rest, runs = without_spans(data, pairs[:, 0], pairs[:, 1])
            rows.append((doc_id, len(data), len(data) - len(rest), runs, rest))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the bytes that stay after each repeated string
    of ``LENGTH`` bytes is removed, all copies included.

    Null texts are empty, and rows without an id are compared like all others. Rows
    that repeat both id and text count once as a source of copies. What stays may begin or end within a character."""
    # equal texts have equal spans, so rows without an id may share the key of id 0;
    # ids travel as text because pandas would round those beside a null
    texts = docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
                        whole_text(F.col("text")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(texts.drop("id"))
    rows = texts.join(spans, ["doc_id", "text_hash"], "left").select(F.col("id").alias("doc_id"), "text", "spans").mapInPandas(
        _removed, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, a digest of the rest, and
    whether anything was removed."""
    rows = without_repeats(corpus_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       (F.col("n_removed") > 0).alias("repeated"))
