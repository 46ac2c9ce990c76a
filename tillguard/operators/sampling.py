"""Exact, repeatable splits and samples.

* chronological split: the first floor(0.8 n) rows in time order are
  history, the rest live;
* stratified split: ceil(0.2 n) test rows shared between labels by largest
  remainder, members drawn by a seeded hash;
* exact sample: exactly floor(n f) rows, the ones with the smallest seeded
  hash draws.

Selections by smallest draw count the draws in narrow buckets first. That one
aggregate gives the totals and the bucket with the cut; the rows of this bucket are
ranked, rows below it are in and rows above it out, so no table is sorted.

Counts are exact; draws depend only on the seed and each row's values, so
they do not change with partitioning.  Sizes are computed from a few
counts on the driver; rows never leave the executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.hashing import unit_draw
from ..session import reliable_checkpoint
from .ranking import with_positions


def floor_fraction(n: int, fraction: float) -> int:
    """floor(n * fraction) in exact arithmetic (fraction read as decimal)."""
    return math.floor(Fraction(str(fraction)) * n)


def ceil_fraction(n: int, fraction: float) -> int:
    return math.ceil(Fraction(str(fraction)) * n)


def chronological_split(df: DataFrame, history_fraction: float = S.HISTORY_FRACTION,
                        ts: str = "timestamp", tie: str = "transaction_id") -> DataFrame:
    """Add ``position`` (1-based, by time with nulls last, then id) and
    ``split``: 'history' for the first floor(fraction * n) positions, else
    'live'.  The rank is range-partitioned, never a single-task window."""
    n = df.count()
    cut = floor_fraction(n, history_fraction)
    ranked = with_positions(df, [F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last()])
    split = F.when(F.col("position") <= F.lit(cut), F.lit("history")).otherwise(F.lit("live"))
    return ranked.withColumn("split", split)


def split_counts(n: int, history_fraction: float = S.HISTORY_FRACTION) -> list[tuple]:
    cut = floor_fraction(n, history_fraction)
    return [("history", cut), ("live", n - cut), (None, n)]


def largest_remainder_quotas(counts: dict, total_take: int) -> dict:
    """Share ``total_take`` between groups in proportion to their counts:
    floor of each exact share, then one more for the largest remainders
    (ties go to the smaller key)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total_take * c) // n for k, c in counts.items()}
    rem = {k: (total_take * c) % n for k, c in counts.items()}
    missing = total_take - sum(base.values())
    order = sorted(counts, key=lambda k: (-rem[k], str(k)))
    for k in order[:missing]:
        base[k] += 1
    return base


def stratified_test_sizes(df: DataFrame, label: str = "is_fraud",
                          test_fraction: float = S.TEST_FRACTION) -> tuple[dict, dict]:
    """Test rows per label, ceil(fraction * n) shared by largest remainder,
    and rows per label.  One small aggregate (a row per label) reaches the
    driver."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    return largest_remainder_quotas(counts, ceil_fraction(n, test_fraction)), counts


#: Equal ranges that draws are counted in; their counts per group go to the driver.
DRAW_BUCKETS = 1 << 14


def _bucket(draw: str) -> Column:
    return F.floor(F.col(draw) * DRAW_BUCKETS)


def draw_histogram(drawn: DataFrame, group: str | None = None, draw: str = "_draw") -> dict[object, dict[int, int]]:
    """Rows per draw bucket of each group (0 without groups, such as labels)."""
    key = F.col(group) if group else F.lit(0)
    out: dict[object, dict[int, int]] = {}
    for g, bucket, n in drawn.groupBy(key.alias("g"), _bucket(draw).alias("b")).agg(F.count(F.lit(1))).collect():
        out.setdefault(g, {})[bucket] = n
    return out


def bucket_of_rank(histogram: Mapping[int, int], k: int) -> tuple[int, int]:
    """The bucket that holds the ``k``-th smallest draw, and the rows before it."""
    before = 0
    for bucket, n in sorted(histogram.items()):
        if before + n >= k:
            return bucket, before
        before += n
    return DRAW_BUCKETS, before


def smallest_draw_members(drawn: DataFrame, quotas: Callable[[dict], dict], group: str | None,
                          columns: Sequence[str], draw: str = "_draw",
                          name: str = "_member") -> DataFrame:
    """Flag, per group, the rows with the smallest draws (ties broken by the
    row's values), without sorting the table. ``quotas`` turns the rows per
    group into the members per group.

    The input is read three times: for the histogram, for the rows in the
    buckets with a cut, which are stored and ranked, and for all others."""
    histogram = draw_histogram(drawn, group, draw)
    key, cut, need = F.col(group) if group else F.lit(0), F.lit(0), F.lit(0)
    for g, quota in quotas({g: sum(h.values()) for g, h in histogram.items()}).items():
        bucket, before = bucket_of_rank(histogram.get(g, {}), quota)
        match = key.eqNullSafe(F.lit(g))
        cut, need = F.when(match, F.lit(bucket)).otherwise(cut), F.when(match, F.lit(quota - before)).otherwise(need)
    at_cut = _bucket(draw) == cut
    band = with_positions(reliable_checkpoint(drawn.where(at_cut)), [draw, *columns], [group] if group else [], "_band_pos")
    band = band.withColumn(name, F.col("_band_pos") <= need).drop("_band_pos")
    return band.unionByName(drawn.where(~at_cut).withColumn(name, _bucket(draw) < cut))


def stratified_split(df: DataFrame, label: str = "is_fraud", test_fraction: float = S.TEST_FRACTION,
                     seed: int = S.SEED, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test'): within each label, the rows with
    the smallest seeded draws fill that label's test quota.  Only the rows
    near each label's cut are ranked, so the table is never sorted."""
    columns = list(columns or df.columns)
    quotas = lambda counts: largest_remainder_quotas(counts, ceil_fraction(sum(counts.values()), test_fraction))
    drawn = df.withColumn("_draw", unit_draw(seed, columns, "stratified"))
    flagged = smallest_draw_members(drawn, quotas, label, columns)
    split = F.when(F.col("_member"), F.lit("test")).otherwise(F.lit("train"))
    return flagged.withColumn("split", split).drop("_draw", "_member")


def rank_smallest_draws(df: DataFrame, size: Callable[[int], int], seed: int, salt: str,
                        columns: Sequence[str] | None = None, name: str = "draw_rank") -> DataFrame:
    """Rank 1..k for the k rows with the smallest seeded draws, NULL for all
    other rows; every row is returned once. ``size`` turns the number of rows into k.

    Only the rows up to the draw bucket that holds the k-th are stored and ranked, so
    the sort touches little more than k rows."""
    columns = list(columns or df.columns)
    drawn = df.withColumn("_draw", unit_draw(seed, columns, salt))
    histogram = draw_histogram(drawn).get(0, {})
    n = sum(histogram.values())
    k = size(n)
    if k > n:
        raise ValueError(f"cannot draw {k} rows from {n}")
    if k <= 0:
        return drawn.withColumn(name, F.lit(None).cast("long")).drop("_draw")
    last, _ = bucket_of_rank(histogram, k)
    ranked = with_positions(reliable_checkpoint(drawn.where(_bucket("_draw") <= last)), ["_draw", *columns], [], name)
    ranked = ranked.withColumn(name, F.when(F.col(name) <= F.lit(k), F.col(name)))
    rest = drawn.where(_bucket("_draw") > last).withColumn(name, F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("_draw")


def exact_sample(df: DataFrame, fraction: float = 0.01, seed: int = S.SEED) -> DataFrame:
    """Exactly floor(n * fraction) rows without replacement; every row has
    the same chance and the same seed gives the same rows."""
    columns = list(df.columns)
    drawn = df.withColumn("_draw", unit_draw(seed, columns, "sample"))
    quotas = lambda counts: {0: floor_fraction(counts.get(0, 0), fraction)}
    flagged = smallest_draw_members(drawn, quotas, None, columns)
    return flagged.where(F.col("_member")).drop("_draw", "_member")


def exclude_rows(df: DataFrame, sample: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows of ``df`` whose key is not among the sample's keys (anti join):
    a key drawn once removes all its rows, repeats included."""
    return df.join(sample.select(key).distinct(), on=key, how="left_anti")
