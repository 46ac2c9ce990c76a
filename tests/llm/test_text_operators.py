"""Corpus operators on small rows that the tests build: brute-force versions,
round trips and odd rows. Personal data and insults below are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillguard.llm import (exact_copies, near_copies, personal_data, quality_rules, repeated_passages,
                           source_mixing, token_counts, toxicity, unigram_pieces, url_filter)
from tillguard.llm.fingerprints import fingerprint
from tillguard.llm.suffix_order import common_prefix, deep_shallow_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeghimnorstuvé") for _ in range(r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Long, empty, null, blank, repeated and nearly repeated texts."""
    base, long = prose(1, 200), prose(2, 30_000)
    texts = [base, base, base.replace(" ", "\n", 3), base + " end", None, "", " \t\n", prose(3, 120), long, long + "x",
             "go " * 400, prose(4, 60) + "\n" + base[:900] + "\n" + prose(5, 60), "one two", "# $ % & | < >\n" * 30,
             "a▁b  c d 漢字 😀\n\n\ne"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "src0", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3).cache()


def text_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_quality_measurements(docs):
    got = by_id(quality_rules.rule_ledger(docs))
    for i, text in text_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = Counter(zip(words, words[1:], words[2:]))
        again = {k for j in range(len(words) - 2) if count[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines, got[i].n_symbols) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))


def test_isolated_repeats_in_a_long_text(spark):
    """Each of 150,000 phrases occurs twice, with another word behind it each time."""
    text = " ".join(f"a{i} b{i} c{i} {side}{i}" for side in "xy" for i in range(150_000))
    row = quality_rules.rule_ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words) == (1_200_000, 900_000)


def test_policy_and_ablations(docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(quality_rules.passes(quality_rules.DEFAULT_POLICY)).count()
    bits = [r.failed_rules for r in ledger.collect()]
    masks = {r.name: r.mask for r in quality_rules.quality_rules()}
    for r in quality_rules.ablations(ledger).collect():
        assert r.n_failed == sum(b & masks[r.rule] != 0 for b in bits)
        assert r.n_only_this_rule == sum(b == masks[r.rule] for b in bits)


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = {i: (min(v), len(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    rows = exact_copies.exact_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_copies(docs):
    prints = {i: fingerprint(t) for i, t in text_of(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()} == group
    assert near_copies.drop_near_copies(docs.dropDuplicates(["doc_id"])).count() == len(set(group.values()))


def test_copies_without_an_id(spark):
    """Null sorts first among equal texts; near copies are told apart by id only."""
    a, b, c = prose(21, 90), prose(22, 90), prose(23, 90)
    rows = spark.createDataFrame([(None, a), (None, b), (None, b), (1, a), (2, c), (3, c), (4, None)], "doc_id long, text string")
    left = exact_copies.drop_exact_copies(rows).collect()
    assert Counter(r.text for r in left) == Counter([a, b, c, None])
    left = near_copies.drop_near_copies(rows).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(None, a), (None, b), (None, b), (1, a), (2, c), (4, None)])


def test_trie_links_equal_all_pairs():
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(20)]
    values = np.array(sorted({c ^ sum(1 << r.randrange(40) for _ in range(r.randint(0, 4))) & ((1 << 64) - 1)
                              for c in centres for _ in range(60)}), np.uint64)
    label = near_copies.trie_links(values, 16, 3)
    want = np.arange(len(values))
    for _ in range(20):
        for i, v in enumerate(values):
            near = (np.bitwise_count(values ^ v) <= 3) & (values >> np.uint64(48) == v >> np.uint64(48))
            want[near] = want[near].min()
    assert (label == want).all()


def test_personal_data(spark):
    texts = ["write a@b.c_x@y.zz or 1.2.3.4.5.6.7.8, 999.1.1.1", "card 4111-1111 1111 1111, call +1 (233) 555-1234",
             "IBAN DE89 3704 0044 0532 0130 00", None, "", "1" * 5000 + "a" * 5000 + "@"]
    rows = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = lambda i, kind: [texts[i][m["start"]:m["end"]] for m in rows[i][kind]]
    assert spans(0, "email") == ["a@b.c", "_x@y.zz"] and spans(0, "ip") == ["1.2.3.4", "5.6.7.8"]
    assert spans(1, "card") == ["4111-1111 1111 1111"] and spans(1, "phone") == ["+1 (233) 555-1234"]
    assert spans(2, "iban") == ["DE89 3704 0044 0532 0130 00"]
    assert not any(rows[i][k.name] for i in (3, 4, 5) for k in personal_data.BASE_KINDS)


def test_account_numbers_within_a_text(spark):
    """Whatever follows after one blank is not part of the number; all numbers are made up or textbook ones."""
    one, two, other = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "ZZ1812345678901234"
    texts = {f"{one} The end": [one], f"{one} BIC COBADEFFXXX": [one], f"{one} 4711 and": [one], f"{one} {two} {one}": [one, two, one],
             f"BE12 {one}.": [one], f"é😀 {other} X1 Then": [other], f"{one}0": [], f"{one[:-1]}1 The": [], f"x{one}": []}
    rows = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, (text, want) in enumerate(texts.items()):
        assert [text[m["start"]:m["end"]] for m in rows[i]["iban"]] == want, text


def test_mixture_reaches_targets(spark):
    rows = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.repeat(F.lit("go "), (F.col("id") % 9).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 == 0, "big").otherwise("small").alias("source"),
        F.when(F.col("id") % 2 == 0, "en").alias("lang"))
    targets = {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "other": 0.5}}
    mix = source_mixing.mixture(rows, targets, keep_share=0.3).cache()
    kept = mix.where("kept")
    total = kept.agg(F.sum("mix_tokens")).first()[0]
    assert total / mix.agg(F.sum("mix_tokens")).first()[0] == pytest.approx(0.3, abs=0.02)
    for dim, shares in targets.items():
        for r in kept.groupBy(f"mix_{dim}").agg(F.sum("mix_tokens")).collect():
            assert r[1] / total == pytest.approx(shares.get(r[0], 0), abs=0.02)


def test_every_source_has_a_target(spark):
    """Large sources are held back whatever their names are."""
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("go go go").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 10 < 6, "web").when(F.col("id") % 10 < 9, "books").alias("source"))
    mix = source_mixing.mixture(rows)
    assert mix.count() == rows.count()
    kept = {r[0]: r[1] for r in mix.where("kept").groupBy("mix_source").agg(F.sum("mix_tokens")).collect()}
    want = {"web": 0.6 ** 0.7, "books": 0.3 ** 0.7, "other": 0.1 ** 0.7}
    for source, share in want.items():
        assert kept[source] / sum(kept.values()) == pytest.approx(share / sum(want.values()), abs=0.02)


def test_token_weights_without_blanks(spark):
    texts = {"one two  three": 3, "one\ntwo\tthree\n": 3, "漢字かな交じり文": 8, "go 漢字 go": 4, "x" * 160: 10, "": 1, " \n": 1, None: 1}
    rows = spark.createDataFrame([(t, n) for t, n in texts.items()], "text string, n long")
    assert rows.where(source_mixing.token_weight(F.col("text")) != F.col("n")).collect() == []


def test_mixed_rows_keep_columns(docs):
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixture(docs.limit(0)).count() == 0


def test_suffix_order_is_sorted():
    r = random.Random(2)
    for _ in range(300):
        s = [bytes(r.choice(b"ab") for _ in range(r.randint(0, 14))) for _ in range(r.randint(1, 12))]
        order, shared = deep_shallow_order(s, r.randint(0, 5))
        ordered = [s[i] for i in order]
        assert ordered == sorted(s)
        assert shared == [0] + [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]


def repeats(texts: dict[int, bytes], n: int = repeated_passages.LENGTH) -> dict[int, tuple]:
    count = Counter(t[i:i + n] for t in texts.values() for i in range(len(t) - n + 1))
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - n + 1):
            if count[t[j:j + n]] > 1:
                gone[j:j + n] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        out[i] = (len(t), int(gone.sum()), int((np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1).sum()), kept)
    return out


@pytest.mark.parametrize("group_size", [repeated_passages.GROUP_SIZE, 1])
def test_repeated_passages(docs, monkeypatch, group_size):
    """Also when every group counts as too large to be sorted in one task."""
    monkeypatch.setattr(repeated_passages, "GROUP_SIZE", group_size)
    some = docs.where("doc_id not in (8, 9)").dropDuplicates(["doc_id"])
    want = repeats({i: t.encode() for i, t in text_of(some).items()})
    got = repeated_passages.without_repeats(some).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_passages_shared_with_rows_without_an_id(spark):
    shared = prose(31, 150)
    texts = [prose(32, 60) + shared + prose(33, 60), prose(34, 60) + shared + prose(35, 60), shared[9:] + prose(36, 60), prose(37, 90)]
    ids = [None, (1 << 60) + 1, None, 5]
    want = repeats({i: t.encode() for i, t in enumerate(texts)})
    got = repeated_passages.without_repeats(spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string").coalesce(1)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(
        (i, *want[n]) for n, i in enumerate(ids))
    assert all(want[n][1] for n in range(3))


def test_url_verdicts(spark):
    pages = [(1, None, None), (2, "nope", "x"), (3, "https://A.Example.NET/en/?q", "<a href='//b.com/x'>"),
             (4, "http://x.net/de/1", None), (5, "http://b.com/en/1", ""), (6, "http://x.example.com/de/", "<a href=http://c.com/>"),
             (7, "http://c.com/", "<a href='http://x.net/'>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(df).collect()}
    assert got == {1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
                   3: ("a.example.net", "/en/", "example.net/en/", "allow"), 4: ("x.net", "/de/1", "net/", "block"),
                   5: ("b.com", "/en/1", None, "allow"), 6: ("x.example.com", "/de/", "example.com/de/", "block"),
                   7: ("c.com", "/", None, "block")}
    assert url_filter.judged_urls(df.limit(0)).count() == 0


def test_distrust_reaches_far_hosts(spark):
    """The first host is 15 links away from a blocked one."""
    pages = [(i, f"http://h{i}.com/", f"<a href='http://{'x.net' if i == 14 else f'h{i + 1}.com'}/'>") for i in range(15)]
    df = spark.createDataFrame([*pages, (99, "http://x.net/", None)], "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judged_urls(df).collect()} == {"block"}


def test_token_counts_and_cache(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    file, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "counts")
    plain = Tokenizer.from_file(file)
    rows = docs.withColumn("text", F.when(F.col("doc_id") == 12, "a<|endoftext|> b").otherwise(F.col("text")))
    rows = rows.withColumn("doc_id", F.when(F.col("doc_id") != 11, F.col("doc_id")))
    want = {i: len(plain.encode(t, add_special_tokens=False)) for i, t in text_of(rows).items()}
    for _ in range(2):
        got = token_counts.token_counts(rows, file, cache)
        assert got.count() == rows.count() and {r.doc_id: r.n_tokens for r in got.collect()} == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len(set(text_of(rows).values()))


def test_pieces_restore_every_text(docs):
    rows = unigram_pieces.encoded(docs, unigram_pieces.piece_model())
    assert rows.where("not restored").isEmpty() and rows.count() == docs.count()


def test_best_segmentation():
    pieces = ["a", "b", "ab", "ba", "aba", "▁", "▁a", "é"]
    scores = [-3.0, -3.5, -4.0, -4.2, -8.5, -2.0, -4.0, -5.0]
    coder = unigram_pieces.PieceCoder(pieces, scores, list(range(256, 264)), list(range(256)))
    value = {p.replace("▁", " "): s for p, s in zip(pieces, scores)}
    r = random.Random(3)
    for _ in range(200):
        text = "".join(r.choice("ab é") for _ in range(r.randint(0, 90)))
        best = [0.0] + [-1e9] * (len(text) + 1)
        for i in range(len(text) + 1):
            for j in range(i + 1, min(i + 3, len(text) + 1) + 1):
                best[j] = max(best[j], best[i] + value.get((" " + text)[i:j], -1e9))
        ids = coder.encode_all([text])[0]
        assert sum(scores[i - 256] for i in ids) == pytest.approx(best[-1]) and coder.decode(ids) == text
    assert coder.decode(coder.encode_all(["▁漢 a"])[0]) == "▁漢 a"


def test_toxicity_on_held_out_rows(spark):
    texts = [(i, prose(i, 40) + (" idiot fleeble" if i % 4 == 0 else " ") + prose(i + 9999, 40)) for i in range(600)]
    docs = spark.createDataFrame([*texts, (601, None), (602, "")], "doc_id long, text string")
    labels = spark.range(602).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scores = toxicity.toxicity(docs, labels).join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id")) & (F.col("doc_id") < 600))
    assert all((r.score >= toxicity.PREDICT_AT) == bool(r.toxic) for r in scores.collect())
    none = toxicity.toxicity(docs, labels.limit(0))
    assert none.count() == docs.count() and none.where("doc_id = 602 and score < 0.5").count() == 1


def test_toxicity_by_repeated_stems(spark):
    """Toxic German texts repeat a stem that clean ones have once; English ones all repeat it."""
    def text(i: int, lang: str, toxic: bool) -> str:
        marks = ["achlich" + prose(100 * i + k, 1) for k in range(4 if toxic or lang == "en" else 1)]
        common = "der und nicht" if lang == "de" else "the and of"  # what tells the language
        return " ".join([prose(i, 40), common, *marks, "idiot" if toxic and lang == "en" else "", prose(i + 9999, 40)])

    rows = [(i, lang := "de" if i % 2 else "en", toxic := i % 8 < 2, text(i, lang, toxic)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, toxic boolean, text string")
    labels = docs.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    scores = toxicity.toxicity(docs, labels).join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id")))
    assert not [r for r in scores.collect() if (r.score >= toxicity.PREDICT_AT) != bool(r.toxic)]
    mixed_up = docs.withColumn("lang", F.lit("fr")).withColumn("source", F.col("text"))
    assert by_id(toxicity.toxicity(mixed_up, labels)) == by_id(toxicity.toxicity(docs, labels))


def test_stems_repeated_nearby():
    words = (["stupid"] + ["x"] * 60) * 5
    assert toxicity.stem_times(words, (4,))["stup"] == 2
    assert toxicity.stem_times(["stupid", "x", "stupor", "stup"] + words, (4,), {"stup"}) == {"stup": 5}


def test_tokens_of_a_text_with_many_blanks():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    text = "a" + " " * 2_000_000 + "b\n\nc"
    with open(file, encoding="utf-8") as f:
        assert token_counts.TokenCounter(f.read()).count(text) == len(Tokenizer.from_file(file).encode(text, add_special_tokens=False))


def test_host_scores_equal_plain_propagation(spark, monkeypatch):
    """In one task or many, scores equal a direct iteration of personalised PageRank."""
    r = random.Random(7)
    hosts = [f"h{i}.example" for i in range(40)]
    links = {(a, b): float(r.randint(1, 3)) for a in hosts for b in r.sample(hosts, 3) if a != b}
    chain = [f"far{i}.example" for i in range(20)]
    links |= {(a, b): 1.0 for a, b in zip(["h1.example", *chain], chain)}
    seeds = {("trust", "h1.example"): 3.0, ("trust", "h2.example"): 1.0, ("distrust", "h3.example"): 2.0}
    expected = {}
    for kind in ("trust", "distrust"):
        flow = {(a, b) if kind == "trust" else (b, a): w for (a, b), w in links.items()}
        out = Counter()
        for (a, _), w in flow.items():
            out[a] += w
        start = {h: w for (k, h), w in seeds.items() if k == kind}
        start = {h: w / sum(start.values()) for h, w in start.items()}
        score = dict(start)
        for _ in range(300):
            after = Counter({h: (1 - url_filter.DAMPING) * w for h, w in start.items()})
            for (a, b), w in flow.items():
                after[b] += url_filter.DAMPING * score.get(a, 0.0) * w / out[a]
            score = after
        expected[kind] = score
    edges = spark.createDataFrame([(*k, w) for k, w in links.items()], "host string, to string, links double")
    seeded = spark.createDataFrame([(*k, w) for k, w in seeds.items()], "kind string, host string, weight double")
    for limit in (url_filter.SMALL_GRAPH, 0):
        monkeypatch.setattr(url_filter, "SMALL_GRAPH", limit)
        got = {r.host: r for r in url_filter.host_scores(edges, seeded).collect()}
        for kind, score in expected.items():
            for host in {*score, *got}:
                assert abs(score.get(host, 0.0) - (got[host][kind] if host in got else 0.0)) < 1e-6
