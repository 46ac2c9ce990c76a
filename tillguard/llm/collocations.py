"""Phrases of two or three words that occur together more often than apart.

Tasks count the word sequences of their texts in shards. The sorted sequences of
a shard become a weighted acyclic automaton: sequences with a common beginning
share its path, states with equal continuations are one, and the last arc
carries the count. The automata are cut at common prefix ranges, the pieces of a
range are united in one task, and only sequences that stay frequent go on to be
scored against the counts of their parts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import corpus_table, stored, whole_text

MIN_COUNT = 10
#: A phrase is dropped when a longer one has this percentage of its occurrences.
WITHIN_PERCENT = 50
PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Ends a piece of text; no word contains it.
BREAK = "\n"
#: Words of a shard. A word's number must fit into ``BITS`` bits, three of them into a long.
SHARD, BITS = 1_000_000, 21
#: Texts that are split into words together.
ROWS = 500
#: So many labels at most are packed three to a long.
PACKED = 1 << BITS
#: Characters of text whose sequences one task unites at a time.
RANGE_CHARS = 3_000_000
#: To place the range borders: sampled phrases per range, and words between two of them.
SAMPLES, EVERY = 40, 100


class Automaton(NamedTuple):
    """Sequences of three labels with counts. Label 0 fills up shorter sequences;
    label i is word i - 1. ``first`` are the labels that leave the start and
    ``first_to`` their states; state s of the middle layer has the arcs
    ``middle_at[s]`` to ``middle_at[s + 1]``, and so on. Each last arc has a count."""

    first: np.ndarray
    first_to: np.ndarray
    middle_at: np.ndarray
    middle: np.ndarray
    middle_to: np.ndarray
    last_at: np.ndarray
    last: np.ndarray
    count: np.ndarray


def _merged_states(at: np.ndarray, *arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For states with the arcs ``at[s]`` to ``at[s + 1]``: which of them to keep, and
    the kept state that has the same arcs as each."""
    size = np.diff(at)
    mixed = np.zeros(at[-1], np.uint64)
    for column in arcs:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    sums = np.add.reduceat(mixed, at[:-1]) if len(size) else mixed
    _, one, group = np.unique(sums, return_index=True, return_inverse=True)
    like = one[group]
    # equal sums only propose a state; its arcs are compared
    same = size == size[like]
    state = np.repeat(np.arange(len(size)), size)
    place = np.arange(at[-1]) - at[state]
    other = np.minimum(at[like[state]] + place, at[-1] - 1)
    differs = np.zeros(at[-1], bool)
    for column in arcs:
        differs |= column != column[other]
    same[state[differs]] = False
    like = np.where(same, like, np.arange(len(size)))
    kept = np.flatnonzero(like == np.arange(len(size)))
    return kept, np.searchsorted(kept, like)


def _arcs_of(states: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs of ``states``, one after another, and how many each has."""
    size = at[states + 1] - at[states]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[states] - (ends - size), size), size


def _layer(codes: np.ndarray, *arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct prefixes ``codes`` of sorted arcs and their merged states."""
    begin = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    at = np.append(begin, len(codes))
    kept, state = _merged_states(at, *arcs)
    index, size = _arcs_of(kept, at)
    return codes[begin], state, np.concatenate(([0], np.cumsum(size))), [a[index] for a in arcs]


def automaton(codes: np.ndarray, count: np.ndarray) -> Automaton:
    """Build the automaton of sorted, distinct sequences, layer by layer from the end."""
    mask = (1 << BITS) - 1
    pairs, pair_to, last_at, (last, count) = _layer(codes >> BITS, codes & mask, count)
    words, word_to, middle_at, (middle, middle_to) = _layer(pairs >> BITS, pairs & mask, pair_to)
    return Automaton(words, word_to, middle_at, middle, middle_to, last_at, last, count)


def sequences(a: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All paths of an automaton: three labels and the count."""
    second, n = _arcs_of(a.first_to, a.middle_at)
    one = np.repeat(a.first, n)
    third, n = _arcs_of(a.middle_to[second], a.last_at)
    return np.repeat(one, n), np.repeat(a.middle[second], n), a.last[third], a.count[third]


def tokens(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, with a break after each piece."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar(BREAK, texts.type), pa.scalar("", texts.type))
    parted = pc.replace_substring_regex(ended, r"[.,;:!?\n\x0B\x0C\r]", f" {BREAK} ")
    flat = pc.list_flatten(pc.split_pattern(pc.replace_substring(parted, "\t", " "), " "))
    return flat.filter(pc.not_equal(flat, pa.scalar("", flat.type)))


def counted_sequences(words: pa.Array, starts: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Sorted distinct words, and codes and counts of the sequences that begin at
    the first ``starts`` tokens of ``words``, two of which may follow these."""
    coded = pa.concat_arrays([words, pa.array([BREAK, BREAK], words.type)]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    known = coded.dictionary.take(pa.array(order)).to_pylist()
    label = np.empty(len(order), np.int64)
    label[order] = np.arange(1, len(order) + 1)
    ids, stop = label[coded.indices.to_numpy()], bisect_left(known, BREAK) + 1
    one, two, three = ids[:starts], ids[1:starts + 1], ids[2:starts + 2]
    word = one != stop
    pair = word & (two != stop)
    code = one << (2 * BITS)
    codes, count = np.unique(np.concatenate((
        code[word], (code | two << BITS)[pair], (code | two << BITS | three)[pair & (three != stop)])), return_counts=True)
    return known, codes, count


def border_code(known: list[str], phrase: tuple[str, ...]) -> int:
    """The lowest code, for the sorted words ``known``, that is not before ``phrase``."""
    code = 0
    for shift, word in zip((2 * BITS, BITS, 0), phrase):
        at = bisect_left(known, word)
        code |= (at + 1) << shift
        if at == len(known) or known[at] != word:
            break
    return code


PIECE_COLUMNS = ("lang string, range int, n_words long, words array<string>, first array<int>, first_to array<int>, "
                 "middle_at array<int>, middle array<int>, middle_to array<int>, last_at array<int>, last array<int>, count array<int>")
_PIECE = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("n_words", pa.int64()), ("words", pa.list_(pa.string())),
                    *((f, pa.list_(pa.int32())) for f in Automaton._fields)])  # a shard has fewer than 2 ** 31 words


def _pieces(lang: str, words: pa.Array, borders: list[tuple[str, ...]]) -> Iterator[pa.RecordBatch]:
    """Automata of one language's tokens, cut at the borders of the prefix ranges."""
    before, after = bisect_left(borders, (lang,)), bisect_left(borders, (lang + "\0",))
    for at in range(0, len(words), SHARD):
        starts = min(SHARD, len(words) - at)
        known, codes, count = counted_sequences(words[at:at + starts + 2], starts)
        words_of = pa.array(known)
        total = int(count[codes & ((1 << 2 * BITS) - 1) == 0].sum())
        cuts = np.searchsorted(codes, [border_code(known, b[1:]) for b in borders[before:after]])
        for part, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(codes)]), before):
            if lo == hi:
                continue
            labels = [codes[lo:hi] >> shift & ((1 << BITS) - 1) for shift in (2 * BITS, BITS, 0)]
            new = np.zeros(len(known) + 1, np.int64)
            for x in labels:
                new[x] = 1
            new[0] = 1
            used = np.flatnonzero(new)
            new[used] = np.arange(len(used))
            one, two, three = (new[x] for x in labels)
            built = automaton(one << 2 * BITS | two << BITS | three, count[lo:hi])
            lists = [words_of.take(pa.array(used[1:] - 1)), *built]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((lang, part, total), _PIECE)] + [
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x).cast(f.type.value_type))
                for x, f in zip(lists, list(_PIECE)[3:])], schema=_PIECE)
            total = 0


def _shards(borders: list[tuple[str, ...]]):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        size = 0
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            for lang in pc.unique(batch["lang"]).to_pylist():
                words = tokens(batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.large_string()))
                held.setdefault(lang, []).append(words)
                size += len(words)
            if size >= SHARD:
                for lang, words in held.items():
                    yield from _pieces(lang, pa.concat_arrays(words), borders)
                held, size = {}, 0
        for lang, words in held.items():
            yield from _pieces(lang, pa.concat_arrays(words), borders)

    return counted


def united(pieces: list[dict]) -> tuple[list[str], list[np.ndarray], np.ndarray]:
    """Sorted words, labels and summed counts of the sequences in several automata."""
    coded = pa.concat_arrays([p["words"] for p in pieces]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    label = np.empty(len(order), np.int64)
    label[order] = np.arange(1, len(order) + 1)
    ids, size, at = label[coded.indices.to_numpy()], len(order) + 1, 0
    pairs, thirds, counts = [], [], []
    for p in pieces:
        own = np.concatenate(([0], ids[at:at + len(p["words"])]))
        at += len(p["words"])
        one, two, three, count = sequences(p["automaton"])
        pairs.append(own[one] * size + own[two])
        thirds.append(own[three].astype(np.int32))
        counts.append(count)
    pair, three, count = np.concatenate(pairs), np.concatenate(thirds), np.concatenate(counts)
    del pairs, thirds, counts
    distinct = None
    if size > PACKED:  # then only the number of a pair and a label fit into a long
        distinct, pair = np.unique(pair, return_inverse=True)
    pair *= size
    pair += three
    order_of = np.argsort(pair, kind="stable")
    pair, count = pair[order_of], count[order_of]
    begin = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
    pair, three = np.divmod(pair[begin], size)
    one, two = np.divmod(pair if distinct is None else distinct[pair], size)
    return coded.dictionary.take(pa.array(order)).to_pylist(), [one, two, three], np.add.reduceat(count, begin, dtype=np.int64)


_COUNTED = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("a", pa.int64())])


def _frequent(min_count: int):
    def frequent(lang: str, pieces: list[dict]) -> pa.RecordBatch:
        known, labels, count = united(pieces)
        often = np.flatnonzero(count >= min_count)
        phrases = [[known[i - 1] for i in row if i] for row in zip(*(x[often].tolist() for x in labels))]
        total = sum(p["n_words"] for p in pieces)
        return pa.RecordBatch.from_pydict({
            "lang": [lang] * (len(phrases) + 1), "words": [0, *map(len, phrases)],
            "phrase": ["", *map(" ".join, phrases)], "a": [total, *count[often].tolist()]}, _COUNTED)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pieces = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                now = row["lang"].as_py(), row["range"].as_py()
                if now != key and pieces:
                    yield frequent(key[0], pieces)
                    pieces = []
                key = now
                pieces.append({"words": row["words"].values, "n_words": row["n_words"].as_py(),
                               "automaton": Automaton(*(row[f].values.to_numpy() for f in Automaton._fields))})
        if pieces:
            yield frequent(key[0], pieces)

    return merged


def range_borders(texts: DataFrame) -> list[tuple[str, ...]]:
    """Sorted (language, word, ...) where the prefix ranges begin.

    One border per ``RANGE_CHARS`` bytes of text reaches the driver, taken from
    ``SAMPLES`` times as many phrases of a random sample. Borders only spread the
    work; any set of them gives the same counts."""
    total = texts.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    ranges = total // RANGE_CHARS
    if not ranges:
        return []
    share = min(1.0, SAMPLES * 8 * EVERY / RANGE_CHARS)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = tokens(pa.array([text.as_py()], pa.large_string())).to_pylist()
                rows = [words[i:i + 3] for i in range(EVERY // 2, len(words) - 2, EVERY)]
                yield pa.RecordBatch.from_pydict({"phrase": [[lang, *r] for r in rows if BREAK not in r]},
                                                 pa.schema([("phrase", pa.list_(pa.string()))]))

    phrases = sorted(tuple(r["phrase"]) for r in texts.sample(share, seed=1).mapInArrow(picked, "phrase array<string>").toLocalIterator())
    return sorted(set(phrases[len(phrases) // (ranges + 1)::max(1, len(phrases) // (ranges + 1))]))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, number of ``words``, ``phrase`` and occurrences ``a`` of all
    sequences of one to three words that occur at least ``min_count`` times. Rows
    with 0 words sum up to all words of a language."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), whole_text(F.col("text")).alias("text"))
    pieces = texts.mapInArrow(_shards(range_borders(texts)), PIECE_COLUMNS)
    return pieces.repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(
        _frequent(min_count), "lang string, words int, phrase string, a long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, within_percent: int = WITHIN_PERCENT,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language of ``docs`` (``lang``, ``text``), ranked.

    A phrase scores a * a / (l * r) millionths, a being its own count and l and r
    those of the two parts it falls into at its weakest cut. Phrases that mostly
    occur within a longer one are dropped. Null texts have no words; a null
    language is ``und``; repeated rows count as often as they occur."""
    counts = stored(phrase_counts(docs, min_count))
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("a").alias("n"))
    parts = counts.where("words > 0").select("lang", "phrase", "a")
    found = counts.where("words > 1")
    head = lambda k: F.substring_index("phrase", " ", k)
    cuts = F.array(F.struct(F.lit(1).alias("k"), head(1).alias("left"), F.substr("phrase", F.length(head(1)) + 2).alias("right")),
                   F.struct(F.lit(2).alias("k"), head(2).alias("left"), head(-1).alias("right")))
    cut = found.select("lang", "phrase", "a", F.explode(F.slice(cuts, F.lit(1), F.col("words") - 1)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    side = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("a").cast("decimal(19,0)").alias(count))
    scored = (cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(19,0)) * a * 1000000 div (l * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")))
    inner = found.where("words = 3").select("lang", "a", F.explode(F.array(head(2), head(-2))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = scored.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {within_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return top.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("weakest.l").cast("long").alias("l"),
        F.col("weakest.r").cast("long").alias("r"), "n", F.col("weakest.score").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(corpus_table(spark, data_dir, "documents"))
