"""Exact ranks, running totals and quantiles without a single-task window.

A window without ``partitionBy`` (or partitioned by a hot key) funnels every
row through one task.  These helpers instead range-partition the rows on the
full sort key, so any key -- however hot -- is split over many tasks:

1. ``repartitionByRange`` on (group, order) and sort inside each partition;
2. tag each row with its partition and its place inside it, and checkpoint
   the tagged rows so the tags survive task retries unchanged;
3. count (or sum) per (partition, group): at most partitions + groups rows;
4. turn those totals into per-partition offsets and add them back. The offsets are
   stored, counted and sent to all tasks, so the ranked rows stay where they are;
   only with more than ``SENT_OFFSETS`` groups is the join shuffled.

Ties in the sort key take consecutive ranks in an unspecified order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_PART, _ROW = "_rk_part", "_rk_row"
#: Offsets (partitions + groups at most) up to which they are sent to all tasks.
SENT_OFFSETS = 2_000_000


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_orders(group: Sequence[str], order: Sequence) -> list[Column]:
    keys = [F.col(g).asc_nulls_last() for g in group]
    for o in order:
        keys.append(F.col(o).asc() if isinstance(o, str) else o)
    return keys


def _tagged(df: DataFrame, group: Sequence[str], order: Sequence,
            num_partitions: int | None) -> DataFrame:
    keys = _sort_orders(group, order)
    n = _num_partitions(df, num_partitions)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id()))
    return reliable_checkpoint(tagged)


def _renamed_group(group: Sequence[str]) -> list[str]:
    return [f"_rk_g{i}" for i in range(len(group))]


def _join_offsets(tagged: DataFrame, offsets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach per-(partition, group) offsets; group values may be NULL."""
    alias = _renamed_group(group)
    off = reliable_checkpoint(offsets)
    if off.count() <= SENT_OFFSETS:
        off = F.broadcast(off)
    for g, a in zip(group, alias):
        off = off.withColumnRenamed(g, a)
    off = off.withColumnRenamed(_PART, "_rk_opart")
    cond = [tagged[_PART] == off["_rk_opart"]]
    cond += [tagged[g].eqNullSafe(off[a]) for g, a in zip(group, alias)]
    joined = tagged.join(off, on=cond, how="inner")
    return joined.drop("_rk_opart", *alias)


def with_positions(df: DataFrame, order: Sequence, group: Sequence[str] = (),
                   name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number within ``group`` in ``order`` (column names
    or sort expressions), as ``row_number()`` would, but distributed."""
    group = list(group)
    tagged = _tagged(df, group, order, num_partitions)
    stats = tagged.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min(_ROW).alias("_rk_first"))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART, *group, "_rk_first",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_before"))
    joined = _join_offsets(tagged, offsets, group)
    pos = F.col("_rk_before") + (F.col(_ROW) - F.col("_rk_first")) + F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop(
        _PART, _ROW, "_rk_first", "_rk_before")


def with_running_sums(df: DataFrame, order: Sequence, sums: dict[str, Column],
                      group: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums in ``order`` within ``group``: for each
    output name, the sum of its expression over this row and all earlier
    rows of the group."""
    group = list(group)
    value_cols = {f"_rk_v_{name}": expr for name, expr in sums.items()}
    tagged = _tagged(df.withColumns(value_cols), group, order, num_partitions)
    totals = tagged.groupBy(_PART, *group).agg(
        *[F.sum(c).alias(f"_rk_t_{c}") for c in value_cols])
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *group, *[
        F.coalesce(F.sum(f"_rk_t_{c}").over(before), F.lit(0)).alias(f"_rk_o_{c}")
        for c in value_cols])
    local = Window.partitionBy(_PART, *group).orderBy(_ROW).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.withColumns({f"_rk_l_{c}": F.sum(c).over(local) for c in value_cols})
    joined = _join_offsets(with_local, offsets, group)
    out = joined.withColumns({
        name: F.col(f"_rk_o__rk_v_{name}") + F.col(f"_rk_l__rk_v_{name}")
        for name in sums})
    drop = [_PART, _ROW] + [c for c in out.columns if c.startswith("_rk_")]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float],
                    group: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between neighbours (the
    value at position q * (n - 1) of the sorted non-null values), per group.

    Returns one row per group and quantile: group columns, ``q``, ``value``.
    Only the rows at the needed positions are kept after ranking, so no
    group's values are ever gathered in one place."""
    group = list(group)
    vals = df.select(*group, value).where(F.col(value).isNotNull())
    ranked = with_positions(vals, [value], group, "_q_pos", num_partitions)
    # group sizes from the ranked (checkpointed) rows, so the input is not recomputed
    counts = ranked.groupBy(*group).agg(F.max("_q_pos").alias("_q_n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    need = (counts.select(*group, "_q_n", F.explode(qs).alias("q"))
            .withColumn("_q_at", F.col("q") * (F.col("_q_n") - 1))
            .withColumn("_q_lo", F.floor("_q_at").cast("long") + 1)
            .withColumn("_q_hi", F.ceil("_q_at").cast("long") + 1)
            .withColumn("_q_frac", F.col("_q_at") - F.floor("_q_at")))
    wanted = (need.select(*group, F.explode(F.array_distinct(F.array("_q_lo", "_q_hi")))
                          .alias("_q_pos")).distinct())
    picked = ranked.join(F.broadcast(wanted), on=[*group, "_q_pos"], how="left_semi") \
        if not group else ranked.join(wanted, on=[*group, "_q_pos"], how="left_semi")
    lo = picked.select(*group, F.col("_q_pos").alias("_q_lo"), F.col(value).alias("_q_vlo"))
    hi = picked.select(*group, F.col("_q_pos").alias("_q_hi"), F.col(value).alias("_q_vhi"))
    out = (need.join(lo, on=[*group, "_q_lo"], how="left")
           .join(hi, on=[*group, "_q_hi"], how="left"))
    result = F.col("_q_vlo") + (F.col("_q_vhi") - F.col("_q_vlo")) * F.col("_q_frac")
    return out.select(*group, "q", result.alias("value"))
