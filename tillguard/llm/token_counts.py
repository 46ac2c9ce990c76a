"""Token counts of documents, with a cache of counts by content digest.

The cache is a table of (tokenizer digest, content digest, count). A text is
encoded only when no row of the cache has its digest, and once however many
documents share it; new counts are appended."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import new_run_folder
from .common import corpus_table, stored, whole_text

TOKEN_LIMIT = 1024
#: How byte-level BPE parts a text before merging, as its public vocabularies define it.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_COLUMNS = "tokenizer string, digest binary, n_tokens long"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable
    bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a tokenizer file.

    Plain byte-level BPE, where merges are ranked by id, is encoded by tiktoken:
    the same tokens several times faster. Other files use ``tokenizers``, and so do
    texts that tiktoken refuses, such as those with a million blanks in a row."""

    def __init__(self, definition: str):
        self._definition, self._fast, self._plain = definition, None, None
        d = json.loads(definition)
        model, split = d["model"], d.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in d.get("added_tokens", [])}
        exact = all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])
                    for t in d.get("added_tokens", []))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        ids = [model["vocab"].get("".join(m), -1) for m in merges]
        if (model.get("type") == "BPE" and d.get("normalizer") is None and split.get("type") == "ByteLevel"
                and split.get("use_regex", True) and not split.get("add_prefix_space") and exact
                and not model.get("ignore_merges") and ids == sorted(set(ids)) and -1 not in ids):
            import tiktoken
            letters = _byte_letters()
            ranks = {bytes(map(letters.__getitem__, word)): i for word, i in model["vocab"].items()
                     if word not in special}
            self._fast = tiktoken.Encoding("counter", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def count(self, text: str) -> int:
        if self._fast:
            try:
                return len(self._fast.encode(text, allowed_special="all"))
            except ValueError:  # its pattern search gave up on a very long run
                pass
        if self._plain is None:
            from tokenizers import Tokenizer
            self._plain = Tokenizer.from_str(self._definition)
            self._plain.no_truncation()
            self._plain.no_padding()
        return len(self._plain.encode(text, add_special_tokens=False))


@lru_cache(maxsize=4)
def _counter(definition: str) -> TokenCounter:
    """One per worker process; making it takes longer than counting many texts."""
    return TokenCounter(definition)


def _counted(docs: DataFrame, definition: str) -> DataFrame:
    """``n_tokens`` for the column ``text``, encoded by the executors."""
    file = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(file.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return docs.withColumn("n_tokens", count("text"))


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id``, bytes and tokens of every row of ``docs``.

    ``cache`` is the folder of the digest table; it is made when missing. Null
    texts are empty and have no tokens. Repeated rows and rows without an id
    each get their count. Two runs may append the same digest: counts for a
    digest are equal, and are read once."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").parquet(cache)
    known = lambda: (spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == version)
                     .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))
    text = whole_text(F.col("text"))
    digest = F.unhex(F.sha2(text, 256))
    rows = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")))
    # one document stands for each text that the cache lacks; only its text is moved
    missing = rows.groupBy("digest").agg(F.min("doc_id").alias("id")).join(known(), "digest", "left_anti")
    texts = (docs.select("doc_id", text.alias("text"), digest.alias("own"))
             .join(missing, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("digest"))))
    new = (_counted(texts, definition).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
           .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens"))
    new.write.mode("append").parquet(cache)
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary of the
    folder that TOKENIZER_DIR names, and whether they exceed the limit.

    It starts with an empty cache; call ``token_counts`` with a lasting folder
    to reuse counts between runs."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(corpus_table(spark, data_dir, "documents"), file, new_run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
