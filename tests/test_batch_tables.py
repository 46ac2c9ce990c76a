"""Merged batch folders hold the same table as the batches themselves."""

from __future__ import annotations

import pathlib
from collections import Counter

import pytest
from pyspark.sql import types as T

from tillguard.streaming import sinks

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("batch_id", T.LongType())])


def rows_of(batch: int) -> list[tuple]:
    return [(None if k == 3 else f"k{k}", 100 * batch + k) for k in range(6) if (batch + k) % 4]


def expected(batches: int, latest: bool) -> dict:
    out = Counter()
    for b in range(batches):
        for k, n in rows_of(b):
            out[k] = n if latest else out[k] + n
    return dict(out)


@pytest.mark.parametrize("latest", [False, True])
def test_merged_batches_keep_the_table(spark, tmp_path, monkeypatch, latest):
    monkeypatch.setattr(sinks, "MERGE", 3)
    table = sinks.BatchTable(str(tmp_path / "table"), SCHEMA, ["k"], latest)
    write = sinks.batch_writer(table)
    current = lambda: {r.k: r.n for r in table.read(spark).collect()}
    assert current() == {}
    for b in range(18):
        write(spark.createDataFrame(rows_of(b), "k string, n long").coalesce(1), b)
        if b in (0, 7, 8, 17):
            assert current() == expected(b + 1, latest)
        if b == 8:  # the batch that completes two levels comes again
            write(spark.createDataFrame(rows_of(b), "k string, n long").coalesce(1), b)
            assert current() == expected(b + 1, latest)
    assert table.folders(spark, 18) == [(2, 0), (2, 9)]
    assert table.folders(spark, 17) == [(2, 0), (1, 9), (1, 12), (0, 15), (0, 16)]
    # a merge that was stopped leaves no success marker
    pathlib.Path(table._merged(2, 9), "_SUCCESS").unlink()
    assert table.folders(spark, 18) == [(2, 0), (1, 9), (1, 12), (1, 15)]
    assert current() == expected(18, latest)
