"""Phrase scores against a plain count, and automata against the sequences they hold."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tillguard.llm import collocations as col

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count=10, best=2000):
    words, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            f.update((lang, tuple(w[i:i + k])) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    found = {key: a for key, a in f.items() if a >= min_count and len(key[1]) > 1}
    inner = {(lang, part) for (lang, w), a in found.items() if len(w) == 3
             for part in (w[:2], w[1:]) if 100 * a >= 50 * f[lang, part]}
    ranked = defaultdict(list)
    for (lang, w), a in found.items():
        if (lang, w) not in inner:
            score, _, l, r = min((1_000_000 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k, f[lang, w[:k]], f[lang, w[k:]])
                                 for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, words[lang], -s) for lang, x in ranked.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(x)[:best], 1))


def made_up(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice("aA bBcé") * r.randint(1, 2) + r.choice(["", " ", " ", "\t", ". ", "\n", "\xa0", " x y z "]) for _ in range(n))


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(col, "RANGE_CHARS", 4000)  # several prefix ranges
    monkeypatch.setattr(col, "EVERY", 5)
    rows = [(None if i % 4 == 0 else "en" if i % 3 else "de", made_up(i, 400)) for i in range(30)]
    rows += [("en", None), ("en", ""), (None, "\n.."), ("fr", "one two"), ("en", "hot pair " * 4000), rows[1]]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, phrase string").repartition(5)
    assert len(col.range_borders(docs.where("text is not null and lang is not null"))) > 3
    got = sorted(map(tuple, col.collocations(docs, per_language=50).collect()))
    assert got == plain_collocations(rows, best=50) and len({g[0] for g in got}) == 3


def test_no_rows(spark):
    assert not col.collocations(spark.createDataFrame([], "lang string, text string")).collect()


def test_automaton_holds_its_sequences():
    random_ = np.random.default_rng(3)
    labels = random_.integers(1, 9, (400, 3))
    labels[::3, 2] = 0
    labels[::9, 1] = 0
    codes, count = np.unique(labels[:, 0] << 2 * col.BITS | labels[:, 1] << col.BITS | np.where(labels[:, 1], labels[:, 2], 0), return_counts=True)
    built = col.automaton(codes, count)
    one, two, three, again = col.sequences(built)
    assert (one << 2 * col.BITS | two << col.BITS | three).tolist() == codes.tolist() and again.tolist() == count.tolist()
    # equal continuations are stored once
    same = col.automaton(np.array([a << 2 * col.BITS | 5 << col.BITS | 7 for a in range(1, 50)]), np.ones(49, int))
    assert len(same.last) == len(same.middle) == 1


def test_union_with_many_words(monkeypatch):
    """Labels that do not fit into one number together are united all the same."""
    def piece(words, codes, count):
        return {"words": pa.array(words), "automaton": col.automaton(np.array(codes), np.array(count)), "n_words": 0}

    code = lambda *x: x[0] << 2 * col.BITS | x[1] << col.BITS | x[2]
    pieces = [piece(["a", "c"], [code(1, 0, 0), code(1, 2, 1)], [3, 1]), piece(["a", "b", "c"], [code(1, 3, 1), code(2, 0, 0)], [5, 2])]
    known, labels, count = col.united(pieces)
    assert known == ["a", "b", "c"] and count.tolist() == [3, 6, 2] and labels[1].tolist() == [0, 3, 0]
    monkeypatch.setattr(col, "PACKED", 0)
    assert [x.tolist() for x in col.united(pieces)[1]] == [x.tolist() for x in labels]
