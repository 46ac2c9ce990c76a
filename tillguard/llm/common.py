"""Shared pieces of the text-corpus operators: table reading, word splitting
and storage of intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, table_path

#: White space between words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
SPACES = SPACE + "+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``labels``) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for null."""
    return F.array_remove(F.split(whole_text(text), SPACES), "")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps reread the files instead of repeating the work, also after an
    executor is lost. Files stay until the checkpoint folder is cleaned."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Join the batches of a partition sorted by ``keys`` into frames of about
    ``rows`` rows that never cut a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(last[::-1].argmin()) if not last.all() else 0
        held = [frame.iloc[cut:]]
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
