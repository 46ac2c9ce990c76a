"""Near words against a comparison of all pairs. The words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tillguard.llm.spelling_variants import letter_runs, spelling_groups


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), c, len(near[w]), n[form[w]] if w in form else None) for w, c in n.items())


def test_groups_equal_all_pairs(spark):
    r = random.Random(4)
    words = ["".join(r.choice("aabé") for _ in range(r.randint(3, 6))) for _ in range(3000)]
    words += ["aaaa"] * 40 + ["aaaab"] * 400 + ["aaabb"] * 4000 + ["", None, "ß" * 500, "ß" * 500, "ß" * 501, "ß" * 501]
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    key = lambda row: tuple(row)[0]
    for length, count, ratio in ((4, 2, 10), (1, 1, 3)):
        got = sorted(map(tuple, spelling_groups(frame, length, count, ratio).collect()), key=key)
        assert got == plain_groups(words, length, count, ratio)
    assert any(g[1] and g[1] != g[2] for g in got)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éa-Bc, ÀÿZ9x"), (2, None), (3, ""), (None, "ok漢字ok")], "doc_id long, text string")
    assert [tuple(x) for x in letter_runs(docs).orderBy("doc_id", "word").collect()] == [
        (None, "ok"), (None, "ok"), (1, "bc"), (1, "x"), (1, "Àÿz"), (1, "Éa")]
    assert not spelling_groups(letter_runs(docs.limit(0))).collect()
