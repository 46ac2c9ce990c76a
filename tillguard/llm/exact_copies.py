"""Exact de-duplication by chunk recipes.

A text is cut at places that its own content decides, so equal passages give
equal chunks wherever they stand. Each distinct chunk gets one identifier,
and a document becomes the ordered list of its chunks' identifiers: its
recipe. Two texts are equal when their recipes are, so only short lists
travel between machines, never the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, stored, whole_text

#: A blank ends a chunk when the next word starts like this (about one word in 200).
CHUNK_END = r"\x20(?=[bdgmpsv][aeio][bdgmpsv])"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; null is empty."""
    spaced = whole_text(text)
    for char in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def recipes(docs: DataFrame, chunk_end: str = CHUNK_END) -> DataFrame:
    """Per row of ``docs``: a row key, ``doc_id``, the digest of the normalised
    text and the digests of its chunks in order. Written once, so that the row
    keys stay the same however often later steps are repeated."""
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    return stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.transform(F.split("body", chunk_end), lambda c: F.unhex(F.sha2(c, 256))).alias("chunks")))


def identified(recipe_rows: DataFrame) -> DataFrame:
    """Replace chunk digests by identifiers: the place of the chunk's first
    copy. Equal identifiers are verified by the chunks' SHA-256 digests, which
    are the grouping key. Copies are combined before rows are exchanged."""
    chunks = recipe_rows.select("row", F.posexplode("chunks").alias("place", "digest"))
    known = chunks.groupBy("digest").agg(F.min(F.struct("row", "place")).alias("chunk_id"))
    return (chunks.join(known, "digest").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))).alias("placed"))
            .select("row", F.col("placed.chunk_id").alias("recipe")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the document its group keeps.

    Texts are equal when they are the same after white-space runs become one
    blank; null counts as empty, and empty texts are copies of each other. The
    smallest ``doc_id`` stays; of repeated rows with that id, one."""
    rows = recipes(docs)
    lists = identified(rows).join(rows.select("row", "doc_id", "text_sha256"), "row")
    lists = lists.withColumn("list_hash", F.xxhash64("recipe"))
    groups = lists.groupBy("list_hash", "recipe").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("group_size"))
    return lists.join(groups, ["list_hash", "recipe"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier ``doc_id`` has.

    Rows that repeat both id and text count as one document; rows without an id
    are compared like others."""
    # one key for id and text, without the id where it is null: join and row number share a shuffle
    key = lambda sha: F.concat_ws(":", sha, F.col("doc_id")).alias("__key")
    kept = exact_copies(docs).where("kept").select(key(F.col("text_sha256")))
    own = docs.select("*", key(F.sha2(normalised(F.col("text")), 256)))
    first = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return own.join(kept, "__key").withColumn("__copy", first).where("__copy = 1").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text is kept."""
    return exact_copies(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
