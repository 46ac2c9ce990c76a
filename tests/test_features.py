"""Feature jobs against their DuckDB reference SQL, and the trailing-hour
frame on hand-built rows with tied times and exact one-hour gaps."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tillguard.operators import features as ft
from tillguard.plans import features as fp

CASES = [
    ("rolling_hour_features", fp.ROLLING_HOUR_FEATURES_SQL),
    ("void_item_ratio", fp.VOID_ITEM_RATIO_SQL),
    ("cashier_profile", fp.CASHIER_PROFILE_SQL),
    ("weight_zscore", fp.WEIGHT_ZSCORE_SQL),
    ("cashier_timeline", fp.CASHIER_TIMELINE_SQL),
    ("build_feature_table", fp.BUILD_FEATURE_TABLE_SQL),
    ("model_inputs", fp.MODEL_INPUTS_SQL),
    ("cashier_void_hotspots", fp.CASHIER_VOID_HOTSPOTS_SQL),
    ("label_distribution", fp.LABEL_DISTRIBUTION_SQL),
    ("mean_by_label", fp.MEAN_BY_LABEL_SQL),
    ("column_maxima", fp.COLUMN_MAXIMA_SQL),
]
ORDERED = {"cashier_void_hotspots"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, compare, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(fp, name)(spark, data_dir)
    compare(df, sql, data_dir, ordered=name in ORDERED, rel=1e-9, abs_=1e-9)


SCHEMA = ("transaction_id string, cashier_id string, timestamp timestamp, void_count long, "
          "no_sale_count long")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_trailing_hour_ties_and_exact_gap(spark):
    d = dt.datetime
    rows = [("a", "C1", d(2026, 3, 2, 10, 0), 1, 0), ("b", "C1", d(2026, 3, 2, 10, 30), 2, 1),
            ("c", "C1", d(2026, 3, 2, 10, 30), 4, 0), ("d", "C1", d(2026, 3, 2, 11, 0), 8, 0),
            ("e", "C1", d(2026, 3, 2, 11, 30), 16, 1), ("f", "C2", d(2026, 3, 2, 10, 30), 32, 0)]
    out = {r.transaction_id: r for r in ft.rolling_hour_features(_rows(spark, rows)).collect()}
    assert {k: out[k].rolling_void_count for k in out} == \
        {"a": 1.0, "b": 3.0, "c": 7.0, "d": 14.0, "e": 24.0, "f": 32.0}
    assert {k: out[k].rolling_txn_count for k in out} == \
        {"a": 1, "b": 2, "c": 3, "d": 3, "e": 2, "f": 1}
    assert out["e"].rolling_no_sale_rate == pytest.approx(1 / 2)


def test_frames_cross_bucket_edges(spark):
    """Rows just before and after a bucket start see each other."""
    d = dt.datetime
    rows = [("a", "C1", d(2026, 3, 2, 5, 59, 59), 1, 0), ("b", "C1", d(2026, 3, 2, 6, 0, 0), 2, 0),
            ("c", "C1", d(2026, 3, 2, 6, 59, 59), 4, 0), ("d", "C1", d(2026, 3, 2, 7, 0, 0), 8, 0)]
    out = {r.transaction_id: r.rolling_void_count
           for r in ft.rolling_hour_features(_rows(spark, rows), bucket_seconds=6 * 3600).collect()}
    # a row exactly one hour older is out: c sees b and c, d sees c and d
    assert out == {"a": 1.0, "b": 3.0, "c": 6.0, "d": 12.0}


def test_repeats_and_nulls(spark):
    d = dt.datetime
    t = d(2026, 3, 2, 10, 0)
    rows = [("a", "C1", t, 1, None), ("a", "C1", t, 1, None), ("b", "C1", t, None, None),
            ("z", None, t, 5, 0), ("y", "C1", None, 5, 0)]
    out = ft.rolling_hour_features(_rows(spark, rows)).collect()
    got = sorted((r.transaction_id, r.rolling_void_count, r.rolling_no_sale_count,
                  r.rolling_txn_count) for r in out)
    # both copies of "a" see each other; "b" sees them too; no no-sale value is known
    assert got == [("a", 2.0, None, 2), ("a", 2.0, None, 2), ("b", 2.0, None, 3)]


def test_rolling_matches_pandas_time_window(spark):
    """Differential check against pandas' time-based rolling sum on rows
    without ties (pandas' '1h' window is (t - 1h, t])."""
    import numpy as np
    rng = np.random.default_rng(7)
    n = 400
    secs = np.sort(rng.choice(np.arange(0, 3 * 86400), size=n, replace=False))
    voids = rng.integers(0, 4, size=n)
    base = pd.Timestamp("2026-03-02")
    rows = [(f"T{i:06d}", "C1", (base + pd.Timedelta(seconds=int(s))).to_pydatetime(),
             int(v), 0) for i, (s, v) in enumerate(zip(secs, voids))]
    pdf = pd.DataFrame({"ts": [r[2] for r in rows], "v": voids}).set_index("ts")
    want = pdf["v"].rolling("1h").sum().tolist()
    out = ft.rolling_hour_features(_rows(spark, rows)).orderBy("transaction_id").collect()
    assert [r.rolling_void_count for r in out] == want


def test_conform_columns_fills_missing_with_zero(spark):
    from tillguard.operators.columns import conform_columns
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    out = conform_columns(df, ["y", "z", "x"])
    assert out.columns == ["y", "z", "x"] and tuple(out.first()) == ("a", 0, 1)


def test_time_and_id_text(spark):
    from pyspark.sql import functions as F
    from tillguard.functions.text import format_ids, format_timestamp, parse_timestamp
    df = spark.createDataFrame([("2026-04-01 10:00:00", 42), ("2026-04-01 10:00:00.250000", 1234567),
                                ("junk", 7)], "t string, n long")
    out = df.select(parse_timestamp("t").alias("ts"), format_ids("n", "T", 6).alias("id")) \
        .select(format_timestamp("ts").alias("s"), "id", F.col("ts")).collect()
    assert [r.s for r in out] == ["2026-04-01 10:00:00", "2026-04-01 10:00:00", None]
    assert [r.id for r in out] == ["T000042", "T1234567", "T000007"]
    assert out[1].ts.microsecond == 250000


def test_stored_profile_gives_the_same_features(spark, sf001, tmp_path):
    rows = fp.transactions(spark, sf001)
    feats, profile = ft.feature_table(rows, profile_path=str(tmp_path / "profile"))
    plain, computed = ft.feature_table(rows)
    assert profile.inputFiles() and all(str(tmp_path) in f for f in profile.inputFiles())
    assert sorted(profile.collect()) == sorted(computed.collect())
    key = lambda r: tuple(map(str, r))
    assert sorted(feats.collect(), key=key) == sorted(plain.collect(), key=key)
