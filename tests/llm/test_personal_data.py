"""Spans of personal data against plain patterns. All addresses and numbers are
made up for the tests."""

from __future__ import annotations

import random
import re

from tillguard.llm.personal_data import BASE_KINDS, CHECKED_KINDS, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in span.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def spans(spark, texts: list[str | None]) -> list[dict[str, list[tuple[int, int]]]]:
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{k.name: [(m.start, m.end) for m in r[k.name]] for k in BASE_KINDS + CHECKED_KINDS}
            for r in sorted(rows, key=lambda r: r.doc_id)]


def test_equals_plain_patterns(spark):
    """Random strings of matches, near misses and characters beyond the first plane."""
    r = random.Random(4)
    parts = ["ann.b@example.org", "@", "a@b", "x@y.z.", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "+49", "+", "0", "7", " ", "-", ".", "(", "é", "😀", "漢", "\n", "call ", "card "]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(1500))]
    for text, got in zip(texts, spans(spark, texts), strict=True):
        for kind, pattern in PLAIN.items():
            want = [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert got[kind] == want, (kind, text)


def test_many_matches_in_one_text(spark):
    """Positions stay right far into a text with tens of thousands of matches."""
    piece = "é mail ann@example.org 😀 10.0.0.1 DE89 3704 0044 0532 0130 00 The "
    (got,) = spans(spark, [piece * 30_000])
    for kind, start, end in (("email", 7, 22), ("ip", 25, 33), ("iban", 34, 61)):
        assert got[kind] == [(start + i * len(piece), end + i * len(piece)) for i in range(30_000)]


def test_words_nearby_raise_the_score(spark):
    near, far = "call me: 10.0.0.1 +1 555 010 9999", "call " + "x" * 60 + " +1 555 010 9999"
    rows = personal_data(spark.createDataFrame([(0, near), (1, far)], "doc_id long, text string")).collect()
    scores = {r.doc_id: r.phone[0].score for r in rows}
    assert scores[0] > scores[1]
