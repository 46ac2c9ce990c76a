"""Prepares a document table for training: quality rules, exact and near
copies, source mixing and piece encoding, one stored table after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillguard.llm.common import corpus_table
from tillguard.llm.exact_copies import drop_exact_copies
from tillguard.llm.near_copies import drop_near_copies
from tillguard.llm.quality_rules import keep_good_documents
from tillguard.llm.source_mixing import mixed_documents
from tillguard.llm.unigram_pieces import encoded, piece_model
from tillguard.session import workspace


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return keep_good_documents(docs)


def exact_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def near_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens follow the target shares."""
    return mixed_documents(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sample with the piece ids of its texts."""
    return encoded(docs, piece_model())


STAGES = [
    ("quality rules", quality_stage),
    ("exact copies", exact_copy_stage),
    ("near copies", near_copy_stage),
    ("source mixing", mixing_stage),
    ("piece encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the workspace
    and read again, so a lost executor repeats one stage at most."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{workspace(spark)}/corpus/run-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
