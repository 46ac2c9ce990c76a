"""The whole preparation of a small document table. The texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, mix_tokens long, kept string"


def prose(seed: int, words: int = 150) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abdeghimnorstuvé") for _ in range(r.randint(3, 9))) for _ in range(words)]


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Copies, bad and empty texts go; the other rows keep every column, also those
    named like the columns of a stage."""
    good = {i: " ".join(prose(i)) for i in range(60)}
    near = " ".join(prose(0, 2000))
    texts = [*good.values(), good[3], good[4].replace(" ", "\n"), near, near + " end", None, "", " \n\t", "buy now " * 300]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", i, f"mine {i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left["quality rules"] == sorted([0, 1, *range(64)])
    assert left["exact copies"] == [*range(60), 62, 63]
    assert left["near copies"] == [*range(60), 62]
    assert 0 < len(left["source mixing"]) < 61 and set(left["source mixing"]) <= set(left["near copies"])
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == left["source mixing"]
    assert all((r.text, r.mix_tokens, r.kept) == (texts[r.doc_id], r.doc_id, f"mine {r.doc_id}") for r in out)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
