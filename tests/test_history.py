"""Splits, samples and planted patterns: exact sizes, disjointness,
partition independence, the published files, and reference SQL where the
result is fixed."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillguard import schemas as S
from tillguard.operators import injection as inj
from tillguard.operators import sampling as smp
from tillguard.plans import history as hp
from tillguard.sources import files

CASES = [
    ("split_history_live", hp.SPLIT_HISTORY_LIVE_SQL),
    ("split_counts", hp.SPLIT_COUNTS_SQL),
    ("class_weight", hp.CLASS_WEIGHT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, compare, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    compare(getattr(hp, name)(spark, data_dir), sql, data_dir)


def _tx(spark, rows):
    return spark.createDataFrame(rows, S.TRANSACTIONS)


def _row(i, ts=None, fraud=0):
    t = ts if ts is not None else dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i)
    return (f"T{i:06d}", "C001", t, 3, 10.0, 0, 0, 1.5, fraud)


@pytest.mark.parametrize("n,history", [(7, 5), (1, 0), (0, 0)])
def test_chronological_split_sizes(spark, n, history):
    out = smp.chronological_split(_tx(spark, [_row(i) for i in range(n)])).collect()
    assert sum(r.split == "history" for r in out) == history
    assert sum(r.split == "live" for r in out) == n - history
    assert sorted(r.position for r in out) == list(range(1, n + 1))


def test_null_times_sort_last(spark):
    rows = [_row(1), ("T000000", "C001", None, 1, 1.0, 0, 0, 0.0, 0), _row(2)]
    out = {r.transaction_id: r.position for r in smp.chronological_split(_tx(spark, rows)).collect()}
    assert out == {"T000001": 1, "T000002": 2, "T000000": 3}


def test_stratified_sizes_by_largest_remainder(spark):
    rows = [_row(i, fraud=1 if i < 10 else 0) for i in range(100)]
    out = smp.stratified_split(_tx(spark, rows)).collect()
    test = Counter(r.is_fraud for r in out if r.split == "test")
    assert test == {0: 18, 1: 2}


def test_largest_remainder_rule():
    # T = ceil(0.2 * 7) = 2; shares 1.714 and 0.286 -> floors 1 and 0; the larger
    # remainder (0.714) takes the missing row
    assert smp.largest_remainder_quotas({0: 6, 1: 1}, 2) == {0: 2, 1: 0}
    # shares 1.6 and 0.4 of T = 2 -> floors 1 and 0, remainder 0.6 wins
    assert smp.largest_remainder_quotas({0: 4, 1: 1}, 2) == {0: 2, 1: 0}
    assert smp.largest_remainder_quotas({0: 3, 1: 2}, 1) == {0: 1, 1: 0}
    assert smp.largest_remainder_quotas({0: 5}, 1) == {0: 1}


def test_stratified_split_is_partition_independent(spark, sf001):
    tx = hp.transactions(spark, sf001)
    a = smp.stratified_split(tx.repartition(3))
    b = smp.stratified_split(tx.repartition(11))
    key = lambda df: Counter(tuple(r) for r in df.where(F.col("split") == "test").collect())
    assert key(a) == key(b)


def test_exact_sample_size_and_repeatability(spark, odd):
    tx = hp.transactions(spark, odd)
    n = tx.count()
    a = smp.exact_sample(tx.repartition(4), 0.01, 42).collect()
    b = smp.exact_sample(tx.repartition(9), 0.01, 42).collect()
    assert len(a) == n // 100
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    full = Counter(map(tuple, tx.collect()))
    assert all(full[k] >= v for k, v in Counter(map(tuple, a)).items())


def test_exclude_rows_law(spark, sf001):
    tx = hp.transactions(spark, sf001)
    sample_ids = {r.transaction_id for r in smp.exact_sample(tx, 0.01, 42).collect()}
    kept = hp.exclude_rows(spark, sf001).collect()
    assert not sample_ids & {r.transaction_id for r in kept}
    removed = tx.where(F.col("transaction_id").isin(list(sample_ids))).count()
    assert len(kept) + removed == tx.count()


def test_planted_patterns(spark, odd):
    tx = hp.transactions(spark, odd)
    n = tx.count()
    out = inj.plant_patterns(tx.repartition(5), 42).collect()
    again = inj.plant_patterns(tx.repartition(2), 42).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, again))
    assert len(out) == n
    sizes = Counter(r.planted for r in out if r.planted)
    k = n * 5 // 1000
    assert sizes == {"sweethearting": n // 100, "skimming": k, "bulk_outlier": k // 2,
                     "amount_outlier": k - k // 2}
    for r in out:
        if r.planted == "sweethearting":
            assert 500 <= r.weight_variance <= 1500 and 1 <= r.total_amount <= 20 and r.is_fraud == 1
            assert round(r.weight_variance, 2) == r.weight_variance
        elif r.planted == "skimming":
            assert r.no_sale_count == 1 and 5 <= r.item_count <= 19 and r.is_fraud == 1
            assert r.item_count - r.void_count in (1, 2)
        elif r.planted == "bulk_outlier":
            assert 300 <= r.item_count <= 999 and 5000 <= r.total_amount <= 20000 and r.is_fraud == 0
        elif r.planted == "amount_outlier":
            assert 10000 <= r.total_amount <= 50000 and r.is_fraud == 0
    untouched = Counter(tuple(r)[:-1] for r in out if r.planted is None)
    original = Counter(map(tuple, tx.collect()))
    assert all(original[k] >= v for k, v in untouched.items())


def test_published_files_round_trip(spark, sf001):
    out = hp.publish_split(spark, sf001)
    hist = files.read_csv(spark, out["history"])
    live = files.read_json_records(spark, out["live"])
    assert hist.count() == out["history_rows"] and live.count() == out["live_rows"]
    stored = spark.read.parquet(out["split"])
    want = stored.where("split = 'history'").select(*S.TRANSACTION_COLUMNS)
    assert Counter(map(tuple, hist.collect())) == Counter(map(tuple, want.collect()))
    # live timestamps are whole seconds, so they survive the text round trip
    want_live = stored.where("split = 'live'").select(*S.TRANSACTION_COLUMNS)
    assert Counter(map(tuple, live.collect())) == Counter(map(tuple, want_live.collect()))


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(Exception):
        hp.split_history_live(spark, str(tmp_path / "nothing-here"))


def test_band_selection_exact_with_identical_rows(spark):
    """All rows equal: every draw ties, the band must widen until it holds
    them, and the count is still exact."""
    rows = [_row(1)] * 1000 + [_row(2, fraud=1)] * 30
    df = _tx(spark, rows)
    out = smp.stratified_split(df).collect()
    test = Counter(r.is_fraud for r in out if r.split == "test")
    assert len(out) == 1030 and test == {0: 200, 1: 6}
    assert len(smp.exact_sample(df, 0.1, 7).collect()) == 103


def test_published_text_is_compressed(spark, sf001):
    out = hp.publish_split(spark, sf001)
    for part in ("history", "live"):
        names = [f.rsplit("/", 1)[-1] for f in spark.read.text(out[part]).inputFiles()]
        assert names and all(n.endswith(".gz") for n in names)
