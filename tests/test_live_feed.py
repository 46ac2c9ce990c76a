"""Live-feed validation: the request rules on hand-built payloads, the
reference SQL on the feed tables, the valid/reject partition law, and
stream ingestion that resumes from its checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

# Made-up request payloads for the tests; some below are deliberately cut off
# or carry wrong types.
BASE = {"transaction_id": "T1", "cashier_id": "C001", "timestamp": "2026-04-01 10:00:00",
        "item_count": 12, "total_amount": 14.5, "void_count": 0, "no_sale_count": 0,
        "weight_variance": -1.25, "is_fraud": 0}


def _payload(**changes):
    import json
    d = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


_ABSENT = object()


def _feed(spark, payloads):
    t = dt.datetime(2026, 4, 1, 10, 0, 1)
    return spark.createDataFrame([(i, t, p) for i, p in enumerate(payloads)],
                                 "feed_id long, received_at timestamp, payload string")


def test_empty_logs_give_one_row(spark, sf001):
    from tillguard.operators import evaluation, monitoring
    from tillguard.sources import tables
    empty = tables.request_log(spark, sf001).limit(0)
    assert monitoring.latency_status(empty, None).collect()[0].asDict() == {
        "as_of": None, "window_end": None, "p95_s": None, "status": None}
    scores = tables.score_log(spark, sf001).limit(0)
    got = evaluation.average_precision(scores).first()
    assert (got.average_precision, got.positives, got.rows) == (None, 0, 0)
