"""Published history read back exactly, features made from it, and till shifts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillguard import schemas as S
from tillguard.operators.shifts import cashier_shifts
from tillguard.plans import features as fp
from tillguard.plans import shifts as sh
from tillguard.sources import files

# Made-up cashier ids with everything that a CSV file could garble.
ODD_TEXTS = ["C1 ", " c1", "", None, 'a"b', '"', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"', "é漢😀", "#x", "\t"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (fp.features_from_published_history, fp.FEATURES_FROM_PUBLISHED_HISTORY_SQL),
    (sh.cashier_shift_summary, sh.CASHIER_SHIFT_SUMMARY_SQL)], ids=["features", "shifts"])
def test_matches_reference_sql(spark, compare, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    compare(job(spark, data_dir), sql, data_dir)


def _history(spark):
    t = dt.datetime(2026, 3, 2, 9, 0, 0, 123456)
    return spark.createDataFrame([(f"T{i}", c, t, 3, 0.1 + i, None, 0, -1.25, 0) for i, c in enumerate(ODD_TEXTS)],
                                 S.TRANSACTIONS)


def test_csv_gives_back_what_was_written(spark, tmp_path):
    rows = _history(spark)
    files.write_csv(rows, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"))
    assert sorted(back.collect(), key=lambda r: r.transaction_id) == sorted(rows.collect(), key=lambda r: r.transaction_id)


def test_features_without_a_source_column_are_zero(spark, tmp_path, caplog):
    files.write_csv(_history(spark).drop("weight_variance"), str(tmp_path / "csv"))
    out = fp.features_from_published_history(spark, "", str(tmp_path / "csv"))
    assert out.columns == S.FEATURE_COLUMNS and out.count() == len(ODD_TEXTS) - 1
    assert out.where("weight_variance = 0 and weight_variance_zscore = 0 and void_count is null").count() == out.count()
    assert "weight_variance_zscore" in caplog.text
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        fp.features_from_published_history(spark, "", str(tmp_path / "none"))


def test_shift_ends_after_more_than_the_gap(spark):
    t = dt.datetime(2026, 4, 1, 9)
    minutes = [0, 30, 61, 61]
    requests = spark.createDataFrame(
        [(i, f"T{i}", "C1", t + dt.timedelta(minutes=m), 1, 0) for i, m in enumerate(minutes)] + [(9, "T0", "C2", t, 5, 5)],
        "feed_id long, transaction_id string, cashier_id string, timestamp timestamp, void_count long, no_sale_count long")
    decisions = spark.createDataFrame([(1, "T0"), (1, "T0"), (2, "T0"), (3, "T7")], "score_id long, transaction_id string")
    out = cashier_shifts(requests, decisions.withColumn("risk_level", F.lit("High Risk"))).orderBy("shift_start").collect()
    assert [(r.cashier_id, r.transactions, r.voids, r.high_risk) for r in out] == [("C1", 2, 2, 2), ("C1", 2, 2, 0)]


def test_published_files_are_bounded(spark, tmp_path):
    rows = spark.range(25).selectExpr("cast(id as string) transaction_id").coalesce(1)
    files.write_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 3
    assert files.read_csv(spark, str(tmp_path / "csv")).count() == 25
