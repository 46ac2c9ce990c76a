"""Selections by smallest draw and distributed ranks: exact members, and plans
that neither sort the table nor shuffle ranked rows again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillguard.functions.hashing import unit_draw
from tillguard.operators import ranking, sampling


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_members_are_the_smallest_draws(spark):
    """One repeated row holds a third of the table and may hold the cut; a group may be null."""
    rows = [(i, "a" if i % 3 else None) for i in range(3000)] + [(7, "a")] * 1500
    drawn = spark.createDataFrame(rows, "id long, g string").repartition(4).withColumn("_draw", unit_draw(1, ["id"]))
    everyone = Counter((r.g, r._draw, r.id) for r in drawn.collect())
    hot = sum(n for (g, d, i), n in everyone.items() if g == "a" and d < min(x[1] for x in everyone if x[2] == 7))
    for quotas in ({"a": hot + 700, None: 10}, {"a": 0, None: 1000}, {"a": 3500, None: 0}, {"a": 1, None: 999}):
        out = sampling.smallest_draw_members(drawn, lambda _: quotas, "g", ["id"]).collect()
        assert Counter((r.g, r._draw, r.id) for r in out) == everyone
        for g, quota in quotas.items():
            want = sorted(x[1:] for x in everyone.elements() if x[0] == g)[:quota]
            assert sorted((r._draw, r.id) for r in out if r._member and r.g == g) == want


def test_quotas_see_the_rows_per_group(spark):
    drawn = spark.range(100).select((F.col("id") % 4 == 0).alias("g"), "id").withColumn("_draw", unit_draw(1, ["id"]))
    seen = {}
    sampling.smallest_draw_members(drawn, lambda counts: seen.update(counts) or counts, "g", ["id"])
    assert seen == {True: 25, False: 75}


def test_ranked_rows_are_not_shuffled_again(spark):
    """Also where Spark itself would not broadcast anything."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select("id", (F.col("id") % 7).alias("g"))
        ranked = ranking.with_positions(rows, [F.col("id").desc()], ["g"])
        assert "Exchange hashpartitioning" not in plan_of(ranked) and "SortMergeJoin" not in plan_of(ranked)
        got = {(r.g, r.position): r.id for r in ranked.collect()}
        for g in range(7):
            ids = sorted((i for i in range(1000) if i % 7 == g), reverse=True)
            assert [got[g, p + 1] for p in range(len(ids))] == ids
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
